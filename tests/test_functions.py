"""Column helpers on made-up edge rows: names, types, rounding, percentages, calendar."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from salesmart.functions import calendar as cal
from salesmart.functions.labels import customer_name, customer_type, person_name, rfm_segment
from salesmart.functions.money import change_percent, gross_revenue, net_revenue, percent, ratio, rounded
from salesmart.operators.ntile import bucket_of_position


def test_store_before_person_and_names_with_missing_parts(spark):
    # Made-up accounts: store and person both set, person only with a null last
    # name, a person id with no person row, and neither id.
    rows = [(1, 10, "Bike Shop", "Ann", "Lee"), (None, 11, None, "Kai", None),
            (None, 12, None, None, None), (None, None, None, None, None), (5, None, None, None, None)]
    df = spark.createDataFrame(rows, "store_id int, person_id int, store_name string, first string, last string")
    out = df.select(customer_type().alias("t"),
                    customer_name(customer_type(), "store_name", person_name("first", "last")).alias("n")).collect()
    assert [(r.t, r.n) for r in out] == [("Store", "Bike Shop"), ("Person", "Kai "), ("Person", " "),
                                         ("Unclassified", "Unclassified"), ("Store", None)]


def test_rounding_is_half_away_from_zero_and_stays_decimal(spark):
    df = spark.createDataFrame([(Decimal("2.345"),), (Decimal("-2.345"),), (Decimal("0.005"),)], "x decimal(19,4)")
    out = df.select(rounded("x").alias("r"))
    assert out.schema["r"].dataType.simpleString() == "decimal(38,2)"
    assert [r.r for r in out.collect()] == [Decimal("2.35"), Decimal("-2.35"), Decimal("0.01")]


def test_percent_and_change_are_null_on_zero_base(spark):
    df = spark.createDataFrame([(Decimal("5"), Decimal("0")), (Decimal("15"), Decimal("10")), (None, Decimal("1"))],
                               "cur decimal(19,4), prev decimal(19,4)")
    out = df.select(change_percent("cur", "prev").alias("c"), percent("cur", "prev").alias("p")).collect()
    assert out[0].c is None and out[0].p is None
    assert out[1].c == Decimal("50") and out[1].p == Decimal("150")
    assert out[2].c is None


def test_quotients_are_rounded_once(spark):
    rows = [("123449996", "1000000000"), ("12345", "100000"), ("-123449996", "1000000000"), ("2", "3"), ("-1", "800")]
    df = spark.createDataFrame([(Decimal(a), Decimal(b)) for a, b in rows], "a decimal(19,4), b decimal(19,4)")
    out = df.select(rounded(percent("a", "b")).alias("p"), rounded(ratio(F.col("a") * 100, F.col("b"))).alias("r")).collect()
    want = [Decimal(x) for x in ("12.34", "12.35", "-12.34", "66.67", "-0.13")]
    assert [r.p for r in out] == want and [r.r for r in out] == want


def test_net_revenue_keeps_eight_places(spark):
    df = spark.createDataFrame([(3, Decimal("33.3333"), Decimal("0.0333"))],
                               "order_qty int, unit_price decimal(19,4), unit_price_discount decimal(19,4)")
    r = df.select(gross_revenue().alias("g"), net_revenue().alias("n")).first()
    gross = Decimal("3") * Decimal("33.3333")
    assert r.g == gross
    assert r.n == gross - gross * Decimal("0.0333")


def test_segment_bands_cover_three_to_fifteen(spark):
    df = spark.range(2, 17).select(F.col("id").cast("int").alias("c"))
    out = {r.c: r.s for r in df.select("c", rfm_segment("c").alias("s")).collect()}
    assert out[2] is None and out[16] is None
    assert out[3] == "Lost" and out[4] == out[6] == "At Risk" and out[7] == out[9] == "Promising"
    assert out[10] == out[12] == "Loyal" and out[13] == out[15] == "Champion"


def test_english_names_and_sunday_first(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 3, 23, 59),)], "order_date timestamp_ntz")
    r = df.select(cal.day_name().alias("d"), cal.weekday_number().alias("w"),
                  cal.month_name(cal.sales_year(), cal.sales_month()).alias("m"),
                  cal.quarter_start().alias("q")).first()
    assert (r.d, r.w, r.m, r.q) == ("Sunday", 1, "March", dt.date(2024, 1, 1))


def test_bucket_formula_matches_ntile_definition(spark):
    rows = [(n, p) for n in (1, 4, 5, 6, 11, 23) for p in range(1, n + 1)]
    df = spark.createDataFrame(rows, "n long, p long")
    got = {(r.n, r.p): r.b for r in df.select("n", "p", bucket_of_position(F.col("p"), F.col("n"), 5).alias("b")).collect()}
    for n, p in rows:
        q, r = divmod(n, 5)
        want = (p - 1) // (q + 1) + 1 if p <= r * (q + 1) else r + (p - 1 - r * (q + 1)) // q + 1
        assert got[(n, p)] == want, (n, p)
