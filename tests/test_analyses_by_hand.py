"""Analyses compared with plain Python over the odd tables, and with hand-worked cases."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from salesmart.plans import  cube, duplicates, kpis, learned, model, profile, rfm
from salesmart.sources.schemas import SCHEMAS
from salesmart.sources.tables import Sources, load_sources

AS_OF = dt.date(2025, 7, 1)


@pytest.fixture(scope="module")
def src(spark, odd):
    return load_sources(spark, odd)


@pytest.fixture(scope="module")
def current(src):
    """The highest revision of each order."""
    out = {}
    for r in src.order_headers.collect():
        if r.order_id not in out or r.revision_number > out[r.order_id].revision_number:
            out[r.order_id] = r
    return out


def _lines(src):
    return {r.order_line_id: r for r in src.order_lines.collect()}.values()


def _header(order_id, revision, customer, day, due, modified=None):
    """A made-up order header."""
    return (order_id, revision, day, day, None, 5, False, None, "A", customer, None, 1, 1, due, Decimal(0), Decimal(0), due,
            None, modified or day)


def _line(order_id, line_id, product=1, total="1"):
    """A made-up order line."""
    return (order_id, line_id, None, 1, product, 1, Decimal(1), Decimal(0), Decimal(total), dt.datetime(2024, 1, 1))


def test_profile_of_every_column(spark, src):
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in profile.profile_sources(src).collect()}
    want = {}
    for table, df in src.items():
        rows = df.collect()
        for column in df.columns:
            values = {r[column] for r in rows} - {None}
            ends = [min(values), max(values)] if values else [None, None]
            text = [x if x is None else str(x).lower() if isinstance(x, bool) else str(x.date()) if isinstance(x, dt.datetime)
                    else format(x, "f") if isinstance(x, Decimal) else str(x) for x in ends]
            want[table, column] = (len(rows), sum(r[column] is None for r in rows), len(values), *text)
    assert got == want


def test_profile_tells_values_apart(spark):
    # Made-up values that differ in case, spaces, accents or sign only.
    rows = [("", Decimal("-0.0000"), None), (" ", Decimal("-10.5"), True), ("a", Decimal("9"), False), ("A", None, None),
            ("é", Decimal("0.0001"), None), ("a", Decimal("9"), None), (None, None, None), ("\U0001f600", None, None)]
    df = spark.createDataFrame(rows, "t string, n decimal(19,4), b boolean")
    assert {r.column_name: tuple(r)[2:] for r in profile.profile_columns(df, "x").collect()} == {
        "t": (8, 1, 6, "", "\U0001f600"), "n": (8, 3, 4, "-10.5000", "9.0000"), "b": (8, 6, 2, "false", "true")}


def test_snapshots_are_copied_forward_without_holding_the_copies(spark):
    # Made-up orders: customer 1 pauses for a quarter, customer 2 comes late.
    orders = [(1, dt.datetime(2024, 1, 5), Decimal(3)), (1, dt.datetime(2024, 7, 2), Decimal(4)), (2, dt.datetime(2024, 7, 1), Decimal(5))]
    days = [dt.date(2024, m, 1) for m in (4, 7, 10)]
    got = rfm.snapshot_metrics(spark.createDataFrame(orders, "customer_id long, order_date timestamp_ntz, total_due decimal(19,4)"), days)
    assert sorted(map(tuple, got.collect())) == [
        (days[0], 1, 87, 1, Decimal(3)), (days[1], 1, 178, 1, Decimal(3)), (days[2], 1, 91, 2, Decimal(7)), (days[2], 2, 92, 1, Decimal(5))]
    after_copying = got._jdf.queryExecution().executedPlan().toString().partition("Generate")[0]
    assert after_copying and "Aggregate" not in after_copying and "Exchange" not in after_copying


def _allocated(lines, due):
    """Shares in ten-thousandths, worked out with fractions."""
    units, whole = int(due * 10000), sum(total for _, total in lines)
    exact = {i: Fraction(units) * Fraction(total) / Fraction(whole) if whole else Fraction(units, len(lines)) for i, total in lines}
    out = {i: math.floor(x) for i, x in exact.items()}
    for i in sorted(out, key=lambda i: (out[i] - exact[i], i))[:units - sum(out.values())]:
        out[i] += 1
    return {i: Decimal(x) / 10000 for i, x in out.items()}


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_duplicate_customers_equal_all_pairs(spark, src):
    names = ["Ana  Silva", "ana silva", "Ana Silvá", "Anna Silva", "An Silva", "Ana Silvaa ", " Bo Li", "Bo Lu", "Bo  Lui", "Ana",
             "BO LI", "Sílvia Reis", "Silvia Reis", "Sylvia Reis", None, "a \U0001f600", "a b", "xy zz", "xy z", "x zz"]
    # Made-up persons and accounts in two territories.
    people = [(i, "IN", None, (n or "x").rpartition(" ")[0], None, (n or "x").rpartition(" ")[2], None, 0, dt.datetime(2024, 1, 1))
              for i, n in enumerate(names)]
    accounts = [(100 + i * 3 + t, i, None, t, "A", dt.datetime(2024, 1, 1)) for i in range(len(names)) for t in (1, 2)]
    accounts += [(900, 0, None, None, "A", dt.datetime(2024, 1, 1)), (901, 0, None, 1, "A", dt.datetime(2024, 1, 1))]
    made_up = Sources(persons=spark.createDataFrame(people, SCHEMAS["persons"]), stores=src.stores,
                      customer_accounts=spark.createDataFrame(accounts, SCHEMAS["customer_accounts"]))
    for own in (made_up, src):
        rows = [(r.customer_id, r.customer_type, r.territory_id, " ".join(x for x in r.customer_name.lower().split(" ") if x))
                for r in model.dim_customer(own).collect()
                if r.customer_name and r.territory_id is not None and r.customer_type != "Unclassified"]
        rows = sorted(r for r in rows if " " in r[3])
        want = {(a[0], b[0]): int(a[3] != b[3]) for a, b in combinations(rows, 2)
                if a[1:3] == b[1:3] and (a[3] == b[3] or _one_edit(a[3], b[3]))}
        got = duplicates.duplicate_customers(own).collect()
        assert len(got) == len(want) and {(r.customer_id, r.duplicate_id): r.distance for r in got} == want


def test_cube_subtotals(spark, src):
    star = [(r.order_date and r.order_date.year, r.territory_group, r.customer_type, r.category_name, r)
            for r in model.sales_star(src).collect()]
    want = defaultdict(lambda: [Decimal(0), 0, set(), set()])
    for *values, r in star:
        for size in range(5):
            for used in combinations(range(4), size):
                own = want[(",".join(cube.DIMENSIONS[i] for i in used), *[values[i] if i in used else None for i in range(4)])]
                own[0], own[1] = own[0] + r.net_revenue, own[1] + r.order_qty
                own[2].add(r.order_id)
                own[3].update({r.customer_id} - {None})
    got = {tuple(r)[:5]: tuple(r)[5:] for r in cube.all_subtotals(cube.sales_cells(src)).collect()}
    assert got.keys() == want.keys()
    for key, (sales, units, orders, buyers) in want.items():
        assert abs(got[key][0] - sales) <= Decimal("0.005") and got[key][1] == units
        assert got[key][2] == pytest.approx(len(orders), rel=0.05) and got[key][3] == pytest.approx(len(buyers), rel=0.05)


def test_customer_value_finds_the_best_customers(spark, sf001):
    orders, before = model.current_headers(load_sources(spark, sf001)), dt.date(2025, 1, 1)
    past, real = defaultdict(Decimal), defaultdict(Decimal)
    for r in orders.collect():
        if r.order_date.date() < before:
            past[r.customer_id] += r.total_due
        elif r.order_date.date() < AS_OF:
            real[r.customer_id] += r.total_due
    expected = {r.customer_id: r.expected_revenue for r in learned.customer_value_forecast(orders, before).collect()}
    assert expected.keys() == past.keys() and min(expected.values()) >= 0
    tenth = len(past) // 10
    spent = lambda by: sum(real[c] for c in sorted(past, key=lambda c: (by[c], c))[-tenth:])
    assert spent(expected) >= Decimal("0.95") * spent(past)
    total = float(sum(real[c] for c in past))
    assert total / 2 < sum(expected.values()) < total * 2


def test_mean_quarter_change_is_taken_before_rounding(spark):
    # Made-up sales: changes of 0.0149999... and 0.0150000... percent, whose mean lies just below a half.
    rows = [(dt.datetime(2022, 7, 1), "3000000"), (dt.datetime(2022, 10, 1), "3000449.9999"),
            (dt.datetime(2023, 7, 1), "7000000"), (dt.datetime(2023, 10, 1), "7001050")]
    fact = spark.createDataFrame(rows, "order_date timestamp_ntz, net string").withColumn("net_revenue", F.expr("cast(net as decimal(38,8))"))
    assert {r.mean_pct_change for r in kpis.quarter_change(fact).collect()} == {Decimal("0.01")}
