"""Copies and old versions are dropped after rows are dealt out, so that no task holds a whole part of the source."""

from __future__ import annotations

from salesmart.operators.dedup import distinct_rows, latest_per_key

ROWS = [(1, 1, "a"), (1, 2, "b"), (1, 2, "b"), (2, 5, None), (2, 5, None), (None, 1, "c"), (None, 1, "c")]


def _below_the_shuffle(df) -> str:
    """The steps that run on the source's own parts; a plan lists the first step last."""
    return df._jdf.queryExecution().executedPlan().toString().rpartition("Exchange")[2]


def test_copies_are_written_once_and_sought_after_the_shuffle(spark):
    df = spark.createDataFrame(ROWS, "key int, version int, note string")
    for together in ((), ["key"]):
        out = distinct_rows(df, together)
        assert sorted(map(str, map(tuple, out.collect()))) == sorted(map(str, set(ROWS)))
        assert "Aggregate" not in _below_the_shuffle(out)


def test_the_latest_version_is_sought_after_the_shuffle(spark):
    df = spark.createDataFrame(ROWS, "key int, version int, note string")
    out = latest_per_key(df, ["key"], "version")
    assert {tuple(r) for r in out.collect()} == {(1, 2, "b"), (2, 5, None), (None, 1, "c")} and out.count() == 3
    assert "Sort" not in _below_the_shuffle(out) and "Window" not in _below_the_shuffle(out)
