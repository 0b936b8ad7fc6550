"""Customer accounts that were probably opened twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.labels import UNCLASSIFIED
from salesmart.plans.model import dim_customer
from salesmart.sources.tables import Sources


def duplicate_customers(src: Sources) -> DataFrame:
    """Pairs of accounts of one type and territory whose names differ by one character at most.

    Names are compared in lower case with single spaces, and need two words. Two
    such names have a spelling in common once at most one character is left out of
    each, so names are joined by these spellings, not compared pair by pair. Each
    different name takes part once, however many accounts bear it.
    """
    place = ["customer_type", "territory_id"]
    plain = F.trim(F.regexp_replace(F.lower("customer_name"), " +", " "))
    accounts = (dim_customer(src).where((F.col("customer_type") != UNCLASSIFIED) & F.col("territory_id").isNotNull())
                .select("customer_id", *place, plain.alias("name")).where(F.instr("name", " ") > 0))
    names = accounts.select(*place, "name").distinct()
    left_out = F.transform(F.sequence(F.lit(1), F.length("name")), lambda at: F.concat(
        F.substring("name", F.lit(1), at - 1), F.substring("name", at + 1, F.length("name"))))
    spellings = names.select(*place, "name", F.explode(F.array_distinct(F.concat(F.array("name"), left_out))).alias("_as"))
    key = F.xxhash64(*place, "_as")
    one = spellings.select(key.alias("_key"), *place, F.col("name").alias("name_a"))
    two = spellings.select(key.alias("_key"), *[F.col(c).alias(f"_{c}") for c in place], F.col("name").alias("name_b"))
    near = (one.join(two, "_key")
            .where((F.col("name_a") < F.col("name_b")) & (F.levenshtein("name_a", "name_b") == 1)
                   & (F.col("customer_type") == F.col("_customer_type")) & (F.col("territory_id") == F.col("_territory_id")))
            .select(*place, "name_a", "name_b", F.lit(1).alias("distance")).distinct())
    same = names.select(*place, F.col("name").alias("name_a"), F.col("name").alias("name_b"), F.lit(0).alias("distance"))
    a = accounts.select(F.col("customer_id").alias("_a"), *place, F.col("name").alias("name_a"))
    b = accounts.select(F.col("customer_id").alias("_b"), *place, F.col("name").alias("name_b"))
    return (near.unionByName(same).join(a, [*place, "name_a"]).join(b, [*place, "name_b"])
            .where((F.col("distance") == 1) | (F.col("_a") < F.col("_b")))
            .select(F.least("_a", "_b").alias("customer_id"), F.greatest("_a", "_b").alias("duplicate_id"), "distance"))
