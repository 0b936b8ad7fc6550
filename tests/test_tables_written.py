"""Jobs that write tables: readable by name from any session, replaced whole, refreshed in parts."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.catalog import publish_table, refresh_table
from salesmart.plans import model, publish, rfm, warehouse
from salesmart.sources.ingest import clean_copy, ingest_sources
from salesmart.sources.schemas import ALL_SCHEMAS, SCHEMAS
from salesmart.sources.tables import SchemaMismatch, Sources, load_sources
from salesmart.storage import fresh_folder

AS_OF = dt.date(2025, 7, 1)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _same(got, want):
    assert got.columns == want.columns
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


@pytest.fixture()
def database(spark):
    return f"test_{uuid.uuid4().hex}"


@pytest.fixture()
def root(spark):
    return fresh_folder(spark, "test-tables")


def test_published_table_is_replaced_whole(spark, database, root):
    name = f"{database}.t"
    publish_table(spark.range(5), name, root)
    reader = spark.table(name)
    with pytest.raises(Exception):  # stopped while writing: the made-up rows divide by zero
        publish_table(spark.range(9).selectExpr("1 / (id - 8) AS id"), name, root)
    assert spark.newSession().table(name).count() == 5
    publish_table(spark.range(3), name, root)
    assert _rows(spark.newSession().table(name)) == [(0,), (1,), (2,)]
    assert reader.count() == 5  # a reader from before the replacement finishes on what it opened
    publish_table(spark.range(0), name, root)
    assert _rows(spark.table(name)) == []


def test_refresh_works_rows_out_once(spark, database, root):
    worked_out = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            worked_out.add(len(batch))
            yield batch

    refresh_table(spark.range(100), f"{database}.t", root)
    got = refresh_table(spark.range(200).mapInPandas(counted, "id long"), f"{database}.t", root)
    assert [tuple(p) for p in got] == [(None, 200, True)] and spark.table(f"{database}.t").count() == 200
    assert worked_out.value == 200


def test_refresh_writes_only_changed_parts(spark, database, root):
    name, schema = f"{database}.t", "year int, text string, other string"
    part = F.col("year")

    def refresh(rows):
        got = refresh_table(spark.createDataFrame(rows, schema).repartition(3), name, root, part)
        assert _rows(spark.table(name).na.fill("-").na.fill(-1)) == sorted(
            (-1 if y is None else y, a or "-", b or "-") for y, a, b in rows)
        return {p.value: (p.rows, p.rewritten) for p in got}

    rows = [(2023, "a", None), (2023, "a", None), (2024, "b", "x"), (None, "c", "y")]
    assert refresh(rows) == {2023: (2, True), 2024: (1, True), None: (1, True)}
    reader = spark.table(name)
    assert refresh(rows[::-1]) == {2023: (2, False), 2024: (1, False), None: (1, False)}
    # A value moves to the neighbouring column, a row moves to a new year, one year loses all rows.
    rows = [(2023, None, "a"), (2023, "a", None), (2025, "b", "x"), (None, "c", "y")]
    assert refresh(rows) == {2023: (2, True), 2025: (1, True), None: (1, False)}
    assert refresh(rows[:2]) == {2023: (2, False)}
    assert refresh([]) == {}
    assert refresh([]) == {}
    assert refresh(rows[:1]) == {2023: (1, True)}
    assert reader.count() == 4


def test_marts_equal_their_queries(spark, sf001, database, root):
    src = load_sources(spark, sf001)
    counts = {r.table_name: r.row_count for r in publish.publish_star_schema(src, root, database, AS_OF).collect()}
    assert set(counts) == set(publish.MODEL_RELATIONS)
    for name, df in publish.model_relations(src, AS_OF).items():
        _same(spark.newSession().table(f"{database}.{name}"), df)
        assert counts[name] == df.count()


def test_a_late_revision_rewrites_only_its_year(spark, odd, database, root):
    src = load_sources(spark, odd)
    publish.refresh_marts(src, root, database, AS_OF)
    order = model.current_headers(src).where("year(order_date) = 2023").join(src.order_lines, "order_id", "left_semi") \
        .orderBy("order_id").limit(1)
    # A made-up revision that moves the order's shipping by a day.
    late = order.withColumns({"revision_number": F.col("revision_number") + 1, "ship_date": F.lit("2023-12-31 05:00").cast("timestamp_ntz")})
    headers = src.order_headers.unionByName(late.select(*src.order_headers.columns)).checkpoint()
    revised = Sources(lambda table: getattr(src, table), order_headers=headers)
    written = {(name, p.value) for name, parts in publish.refresh_marts(revised, root, database, AS_OF).items()
               for p in parts if p.rewritten}
    assert written == {("fact_sales", 2023)}
    for name, df in publish.model_relations(revised, AS_OF).items():
        _same(spark.table(f"{database}.{name}"), df)
    again = publish.refresh_marts(revised, root, database, AS_OF)
    assert not any(p.rewritten for parts in again.values() for p in parts)


def test_incremental_refresh_ends_like_a_full_one(spark, sf001, database, root):
    src, cut = load_sources(spark, sf001), dt.date(2025, 4, 1)
    rows = publish.incremental_refresh(src, cut, root, database, AS_OF).collect()
    early, late = (publish.model_relations(s, AS_OF) for s in (publish.known_before(src, cut), src))
    for r in rows:
        part = (F.year("order_date").eqNullSafe(F.lit(r.sales_year)) if r.table_name == "fact_sales" else F.lit(True))
        was, now = early[r.table_name].where(part), late[r.table_name].where(part)
        assert r.row_count == now.count()
        assert r.rewritten == bool(was.exceptAll(now).count() or now.exceptAll(was).count()), r
    assert {r.rewritten for r in rows} == {True, False}
    _same(spark.table(f"{database}.fact_sales"), late["fact_sales"])


def test_views_are_registered(spark, sf001):
    out = {r.view_name: r.row_count for r in jobs.publish_views(spark, sf001).collect()}
    assert set(out) == set(publish.MODEL_RELATIONS)
    assert spark.sql("SELECT count(*) FROM fact_sales").first()[0] == out["fact_sales"]


def test_warehouse_is_read_from_another_session(spark, odd, root):
    src = load_sources(spark, odd)
    warehouse.build_warehouse(src, root)
    counts = {r.relation_name: (r.relation_type, r.row_count) for r in warehouse.build_warehouse(src, root).collect()}
    other = spark.newSession()
    for table, name in warehouse.TABLES.items():
        assert counts[name] == ("table", getattr(src, table).count())
        assert other.table(name).count() == counts[name][1]
    today = spark.sql("SELECT current_date()").first()[0]
    for name, df in publish.model_relations(src, today).items():
        assert dict(other.table(f"default.{name}").dtypes) == dict(df.dtypes), name
        _same(spark.table(f"default.{name}"), df)
        assert counts[name] == ("view", df.count())
    # Views show rows added later: a made-up order of a customer who had none.
    customer = src.customer_accounts.join(src.order_headers, "customer_id", "left_anti").agg(F.min("customer_id")).first()[0]
    order = src.order_headers.limit(1).withColumns({"order_id": F.lit(-5).cast("long"), "customer_id": F.lit(customer)})
    order.select(*src.order_headers.columns).write.insertInto("sales.order_headers")
    assert spark.newSession().table("default.dim_customer_segment").where(F.col("customer_id") == customer).count() == 1


def test_clean_copies_are_read_like_the_raw_tables(spark, odd, database, root):
    counts = {r.table_name: r for r in ingest_sources(spark, odd, root, database).collect()}
    clean = load_sources(spark, database, "catalog")
    for name, df in clean.items():
        assert df.count() == counts[name].rows_written > 0
        assert counts[name].rows_read >= counts[name].rows_written + counts[name].rows_quarantined
    raw = load_sources(spark, odd)
    _same(clean.order_headers, model.current_headers(raw))
    _same(clean.order_lines, raw.order_lines.distinct())
    _same(rfm.rfm_metrics(model.current_headers(clean)), rfm.rfm_metrics(model.current_headers(raw)))


def test_rows_without_a_required_value_are_quarantined(spark, odd, database, root, tmp_path):
    for name, df in load_sources(spark, odd).items():
        if name == "order_lines":  # made-up faults: two copies of a line lose its price
            broken = df.limit(1).withColumn("unit_price", F.lit(None).cast("decimal(19,4)"))
            df = df.unionByName(broken).unionByName(broken)
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    counts = {r.table_name: r.rows_quarantined for r in ingest_sources(spark, str(tmp_path), root, database).collect()}
    assert counts.pop("order_lines") == 2 and set(counts.values()) == {0}
    held = spark.table(f"{database}_quarantine.order_lines").collect()
    assert len(held) == 2 and all(r.unit_price is None for r in held)
    assert spark.table(f"{database}.order_lines").where("unit_price IS NULL").count() == 0


@pytest.mark.parametrize("table", ["order_headers", "order_lines"])
def test_clean_copies_never_hold_a_whole_part_of_a_feed(spark, odd, table):
    clean, _ = clean_copy(table, load_sources(spark, odd).items()[list(SCHEMAS).index(table)][1])
    on_source_parts = clean._jdf.queryExecution().executedPlan().toString().rpartition("Exchange")[2]
    assert "Scan" in on_source_parts and not any(step in on_source_parts for step in ("Aggregate", "Sort", "Window"))


@pytest.mark.parametrize("table", ["order_headers", "order_lines"])
def test_tasks_of_clean_copies_do_not_grow_with_the_table(spark, table, monkeypatch):
    monkeypatch.setattr("salesmart.operators.dedup.ROWS_PER_TASK", 100)
    value = lambda f: F.timestamp_seconds("id") if f.dataType.typeName() == "timestamp_ntz" else F.col("id")
    made_up = spark.range(4000).select(*[value(f).cast(f.dataType).alias(f.name) for f in SCHEMAS[table]])
    clean, _ = clean_copy(table, made_up.unionByName(made_up.where("order_id < 400")))
    held = [r["count"] for r in clean.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(held) == 4000 and max(held) < 150  # the session alone deals out 8 parts


def test_ingest_stops_on_missing_column(spark, tmp_path, odd, database, root):
    for name, df in load_sources(spark, odd).items():
        if name == "territories":
            df = df.drop("group_name")
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(SchemaMismatch):
        ingest_sources(spark, str(tmp_path), root, database)


def test_refreshed_reports_equal_their_queries(spark, sf001, database, root):
    src = load_sources(spark, sf001)
    counts = {r.table_name: r.row_count for r in publish.refresh_reports(src, root, database, AS_OF).collect()}
    assert set(counts) == set(publish.REPORTS)
    for name in publish.REPORTS:
        want = getattr(jobs, name)(spark, sf001)
        assert counts[name] == want.count(), name
        _same(spark.table(f"{database}.{name}"), want)


def test_every_table_has_a_schema():
    assert set(warehouse.TABLES) | {"shipments"} == set(ALL_SCHEMAS)
