"""Approximate measures stay within their stated error of brute-force exact values."""

from __future__ import annotations

import bisect
from collections import Counter, defaultdict

import pytest

from salesmart import jobs
from salesmart.plans import model, rfm
from salesmart.sources.tables import load_sources
from tests.conftest import DATA_DIR, duck_views

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request):
    return f"{DATA_DIR}/{request.param}"


@pytest.fixture()
def fduck(folder):
    return duck_views(folder)


def _rank_ok(sorted_values, value, target_rank, slack):
    """Some rank held by ``value`` (1-based, any among equal values) lies within ``slack``."""
    lo = bisect.bisect_left(sorted_values, value) + 1
    hi = bisect.bisect_right(sorted_values, value)
    return lo <= hi and lo - slack <= target_rank <= hi + slack


def test_distinct_customers_within_five_percent(spark, fduck, folder):
    got = {(r.sales_year, r.sales_month): r.distinct_customers
           for r in jobs.approx_distinct_customers_by_month(spark, folder).collect()}
    want = dict(((y, m), n) for y, m, n in fduck.sql(
        "SELECT year(order_date), month(order_date), count(DISTINCT customer_id) "
        "FROM order_headers GROUP BY 1, 2").fetchall())
    assert set(got) == set(want)
    for k, n in want.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_monetary_cut_points_within_one_percent_of_rank(spark, folder):
    metrics = rfm.rfm_metrics(model.current_headers(load_sources(spark, folder)))
    values = sorted(r.monetary for r in metrics.select("monetary").collect())
    n = len(values)
    got = jobs.approx_monetary_quantiles(spark, folder).collect()
    assert [r.quantile for r in got] == [0.2, 0.4, 0.6, 0.8]
    for r in got:
        assert _rank_ok(values, r.cut_point, r.quantile * n, 0.01 * n), r


def test_order_value_quantiles_per_month(spark, fduck, folder):
    per_month = defaultdict(list)
    for _, y, m, v in fduck.sql(
            "SELECT DISTINCT order_id, year(order_date), month(order_date), total_due FROM order_headers h "
            "WHERE revision_number = (SELECT max(revision_number) FROM order_headers x "
            "WHERE x.order_id = h.order_id)").fetchall():
        per_month[(y, m)].append(v)
    got = jobs.approx_order_value_quantiles(spark, folder).collect()
    assert {(r.sales_year, r.sales_month) for r in got} == set(per_month)
    for r in got:
        values = sorted(per_month[(r.sales_year, r.sales_month)])
        n = len(values)
        assert r.orders == n
        slack = max(1, 0.01 * n)
        assert _rank_ok(values, r.median_total_due, 0.5 * n, slack), r
        assert _rank_ok(values, r.p90_total_due, 0.9 * n, slack), r


def test_top_products_inclusion_and_counts(spark, fduck, folder):
    counts = dict(fduck.sql("SELECT product_id, count(*) FROM (SELECT DISTINCT * FROM order_lines) "
                           "GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r.product_id: r.est_lines for r in jobs.approx_top_products(spark, folder).collect()}
    for pid, c in counts.items():
        if c >= 0.01 * n:
            assert pid in got, pid
        if c < 0.005 * n:
            assert pid not in got, pid
    for pid, est in got.items():
        assert abs(est - counts[pid]) <= 0.005 * n


def _positions(keys):
    """Per key value, the (first, last) 0-based positions it holds in ascending order."""
    ordered = sorted(keys)
    return {v: (bisect.bisect_left(ordered, v), bisect.bisect_right(ordered, v) - 1) for v in set(keys)}


def test_rfm_scores_within_one_percent_of_bucket(spark, folder):
    exact = {r.customer_id: r for r in jobs.rfm_scores(spark, folder).collect()}
    got = jobs.approx_rfm_segments(spark, folder).collect()
    n = len(exact)
    assert {r.customer_id for r in got} == set(exact)
    slack = 0.01 * n
    for score, key in (("r_score", lambda r: -r.recency_days), ("f_score", lambda r: r.frequency),
                       ("m_score", lambda r: r.monetary)):
        ordered = sorted(exact.values(), key=key)
        bucket = {}
        for pos, r in enumerate(ordered):
            b = getattr(r, score)
            lo, hi = bucket.get(b, (pos, pos))
            bucket[b] = (min(lo, pos), max(hi, pos))
        held = _positions([key(r) for r in ordered])
        for r in got:
            lo, hi = held[key(exact[r.customer_id])]
            blo, bhi = bucket[getattr(r, score)]
            assert lo <= bhi + slack and hi >= blo - slack, (score, r)
    for r in got:
        e = exact[r.customer_id]
        assert (r.recency_days, r.frequency) == (e.recency_days, e.frequency)
        assert r.rfm_combined == r.r_score + r.f_score + r.m_score
    assert Counter(r.rfm_segment for r in got)
