"""Streaming jobs end equal to their batch queries, whatever the batching, restarts and replays.

The feeds are the odd tables (nulls, repeated rows, several revisions per
order) cut into files in a shuffled order, so lines and parcels arrive before their
headers and lower revisions after higher ones. Each stream is stopped after
part of the files and restarted with the rest.
"""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from salesmart.plans import model, quality, rfm
from salesmart.sources.schemas import SCHEMAS, SHIPMENTS
from salesmart.sources.tables import Sources, load_sources
from salesmart.storage import fresh_folder
from salesmart.streaming.lines import LineDedup
from salesmart.streaming.sales import SalesFeeds

ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
PARTS = 6
FEEDS = ("order_headers", "order_lines", "shipments")
AS_OF = dt.date(2025, 7, 1)


def _write_parts(feed, table, first, last, seed):
    rows = pq.read_table(os.path.join(ODD, f"{table}.parquet"))
    chunks = np.array_split(np.random.default_rng(seed).permutation(rows.num_rows), PARTS)
    out = os.path.join(feed, f"{table}.parquet")
    os.makedirs(out, exist_ok=True)
    for i in range(first, last):
        pq.write_table(rows.take(chunks[i]), os.path.join(out, f"part-{i:03d}.parquet"))


@pytest.fixture()
def feed(tmp_path):
    """A feed folder holding the first half of each feed; ``more()`` adds the rest."""
    folder = str(tmp_path / "feed")
    for seed, table in enumerate(FEEDS):
        _write_parts(folder, table, 0, PARTS // 2, seed)

    def more():
        for seed, table in enumerate(FEEDS):
            _write_parts(folder, table, PARTS // 2, PARTS, seed)

    return folder, more


def _same(got, want):
    assert got.columns == want.columns
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _daily(orders):
    return (orders.groupBy(F.to_date("order_date").alias("order_day"))
            .agg(F.count("*").alias("orders"), F.sum("total_due").cast("decimal(38,4)").alias("revenue")))


def _late(headers, shipments):
    """Late orders in plain Python: {order_id: (customer_id, booked day, first parcel, days late)}."""
    current, first = {}, {}
    for r in headers.collect():
        if r.order_id not in current or r.revision_number > current[r.order_id].revision_number:
            current[r.order_id] = r
    for r in shipments.collect():
        first[r.order_id] = min(first.get(r.order_id, r.ship_date), r.ship_date)
    out = {}
    for order_id, r in current.items():
        if r.ship_date is None or r.ship_date.date() >= AS_OF:
            continue
        sent, booked = first.get(order_id), r.ship_date.date()
        if sent is None or sent.date() > booked:
            out[order_id] = (r.customer_id, booked, sent, sent and (sent.date() - booked).days)
    return out


def _check_all(spark, feeds, src):
    orders = model.current_headers(src)
    _same(feeds.current_orders(spark), orders)
    _same(feeds.daily_revenue(spark), _daily(orders))
    _same(feeds.fact(spark), model.fact_sales(src))
    _same(feeds.rejected_lines(src.products), quality.rejected_order_lines(src))
    late = {r[0]: tuple(r)[1:] for r in feeds.late_shipments(spark, AS_OF).collect()}
    assert late == _late(src.order_headers, src.shipments)
    return late


def test_feeds_match_batch_after_restarts(spark, feed):
    folder, more = feed
    root, src = fresh_folder(spark, "test-feeds"), load_sources(spark, ODD)
    SalesFeeds(root).run(spark, folder, files_per_batch=1)
    SalesFeeds(root).compact(spark)
    more()
    feeds = SalesFeeds(root)  # a restarted job knows only the folder
    feeds.run(spark, folder, files_per_batch=2)
    assert len(_check_all(spark, feeds, src)) > 20
    feeds.run(spark, folder)  # nothing new
    feeds.compact(spark)
    _check_all(spark, feeds, src)


def test_no_rows_yet(spark):
    feeds = SalesFeeds(fresh_folder(spark, "test-feeds"))
    feeds.compact(spark)
    assert feeds.daily_revenue(spark).collect() == [] == feeds.late_shipments(spark).collect()


def test_a_stopped_batch_leaves_nothing_behind(spark):
    feeds, lines = SalesFeeds(fresh_folder(spark, "test-feeds")), load_sources(spark, ODD).order_lines
    broken = lines.withColumn("order_qty", F.expr("order_qty div (order_line_id - order_line_id)"))
    with pytest.raises(Exception):
        feeds.lines.append(broken, 0)
    assert feeds.lines.rows(spark).count() == 0
    feeds.lines.append(lines, 0)
    feeds.lines.append(lines, 0)  # the replay
    assert feeds.lines.rows(spark).count() == lines.count()


def test_line_dedup_matches_clean_lines_after_restart(spark, feed):
    folder, more = feed
    job = LineDedup(fresh_folder(spark, "test-line-dedup"))
    job.run(spark, folder, files_per_batch=1)
    more()
    job.run(spark, folder, files_per_batch=1)
    _same(job.lines(spark), model.clean_lines(load_sources(spark, ODD).order_lines))


def _made_up_feeds(spark, seed):
    """Made-up rows: revisions move orders to other customers, days and totals; some orders never get a header."""
    rnd = random.Random(seed)
    start = dt.datetime(2024, 2, 1)
    known = sorted(r.product_id for r in load_sources(spark, ODD).products.select("product_id").collect())[:15]
    headers, lines, parcels = [], [], []
    for order_id in range(1, 80):
        for rev in range(1, rnd.randint(1, 4) + 1):
            day = start + dt.timedelta(days=rnd.randint(0, 30))
            booked = rnd.choice([None, day + dt.timedelta(days=7)])
            total = Decimal(rnd.randint(1, 9999)) / 100
            headers.append((order_id, rev, day, day, booked, 5, False, None, f"AC{order_id}", rnd.randint(1, 9), None,
                            rnd.randint(1, 4), 1, total, Decimal("0"), Decimal("0"), total, None, day))
    for line_id in range(1, 300):
        price = Decimal(rnd.randint(100, 99999)) / 100
        lines.append((rnd.randint(1, 95), line_id, None, rnd.randint(1, 5), rnd.choice([*known, 900001, 900002]), 1, price,
                      Decimal(rnd.choice(["0", "0.05", "0.1"])), price, start))
    for parcel_id in range(1, 150):
        sent = start + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 50))
        parcels.append((parcel_id, rnd.randint(1, 95), None, sent, sent))
    tables = {"order_headers": (headers, SCHEMAS["order_headers"]), "order_lines": (lines, SCHEMAS["order_lines"]),
              "shipments": (parcels, SHIPMENTS)}
    out = {}
    for name, (rows, schema) in tables.items():
        rows += rnd.sample(rows, 20)  # exact copies
        rnd.shuffle(rows)
        out[name] = spark.createDataFrame(rows, schema)
    return out


@pytest.mark.parametrize("seed", [3, 4])
def test_any_batching_and_replay_gives_the_same(spark, seed):
    tables = _made_up_feeds(spark, seed)
    feeds = SalesFeeds(fresh_folder(spark, "test-feeds"))
    for log in (feeds.headers, feeds.lines, feeds.shipments):
        parts = tables[log.table].randomSplit([1.0] * 4, seed=seed)
        for i, part in enumerate(parts):
            log.append(part, i)
            if i == 2:
                feeds.compact(spark)
        log.append(parts[1], 1)  # replay after a stop
        log.append(parts[0], 4)  # the same rows arriving again
    src = load_sources(spark, ODD)
    assert _check_all(spark, feeds, Sources(lambda table: getattr(src, table), **tables))
    _same(rfm.rfm_metrics(feeds.current_orders(spark)), rfm.rfm_metrics(model.current_orders(tables["order_headers"])))
