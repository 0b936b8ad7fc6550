"""Business labels: customer display names and types, RFM segment bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STORE, PERSON, UNCLASSIFIED = "Store", "Person", "Unclassified"

# RFM bands on the sum of three quintile scores (each 1-5), highest first.
SEGMENT_BANDS = (
    (13, 15, "Champion"),
    (10, 12, "Loyal"),
    (7, 9, "Promising"),
    (4, 6, "At Risk"),
    (3, 3, "Lost"),
)
SEGMENTS = tuple(label for _, _, label in SEGMENT_BANDS)


def customer_type(store_id: Column | str = "store_id", person_id: Column | str = "person_id") -> Column:
    """Store when the account has a store id, else Person when it has a person id.

    The test is on the id itself, not on whether it matches a row.
    """
    store_id = F.col(store_id) if isinstance(store_id, str) else store_id
    person_id = F.col(person_id) if isinstance(person_id, str) else person_id
    return (F.when(store_id.isNotNull(), F.lit(STORE))
            .when(person_id.isNotNull(), F.lit(PERSON))
            .otherwise(F.lit(UNCLASSIFIED)))


def person_name(first: Column | str = "first_name", last: Column | str = "last_name") -> Column:
    """``first + ' ' + last`` where a null or missing part counts as empty text."""
    first = F.col(first) if isinstance(first, str) else first
    last = F.col(last) if isinstance(last, str) else last
    return F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit("")))


def customer_name(ctype: Column | str, store_name: Column | str, full_name: Column | str) -> Column:
    ctype = F.col(ctype) if isinstance(ctype, str) else ctype
    store_name = F.col(store_name) if isinstance(store_name, str) else store_name
    full_name = F.col(full_name) if isinstance(full_name, str) else full_name
    return (F.when(ctype == STORE, store_name)
            .when(ctype == PERSON, full_name)
            .otherwise(F.lit(UNCLASSIFIED)))


def rfm_segment(combined: Column | str = "rfm_combined") -> Column:
    """Band label of a combined RFM score; null outside 3-15."""
    combined = F.col(combined) if isinstance(combined, str) else combined
    expr = None
    for lo, hi, label in SEGMENT_BANDS:
        cond = combined.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
