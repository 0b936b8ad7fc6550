"""Exact tiles equal Spark's own ``ntile``, which sorts all rows in one task."""

from __future__ import annotations

import pytest

from salesmart.operators.tiles import with_tiles


@pytest.mark.parametrize("seed,n", [(1, 0), (2, 1), (3, 4), (4, 5), (5, 13), (6, 999), (7, 30_000)])
def test_tiles_equal_ntile(spark, seed, n):
    # Made-up rows: over half share one value, so that tiles end inside a large tie.
    df = spark.range(n).selectExpr(
        "id * 3 - 50 AS id", f"if(rand({seed}) < 0.6, 1, cast(rand({seed} + 9) * 9 as int)) AS v",
        f"cast(if(rand({seed} + 1) < 0.4, 2.29, rand({seed} + 2) * 1000000) as decimal(38,4)) AS money",
        f"if(rand({seed} + 3) < 0.1, null, cast(rand({seed} + 4) * 3 as int)) AS g").checkpoint()
    for group in ("0", "g"):
        got = with_tiles(df, {"a": "-v", "b": "money"}, "id", 5, group)
        want = df.selectExpr("*", f"ntile(5) OVER (PARTITION BY {group} ORDER BY v DESC, id) AS a",
                             f"ntile(5) OVER (PARTITION BY {group} ORDER BY money, id) AS b")
        assert got.count() == n
        assert got.exceptAll(want).count() == 0
