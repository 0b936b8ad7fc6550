"""Exact ``NTILE`` scores by the rows at which one tile ends and the next begins.

``ntile`` over all rows sorts them in one task. A score needs only the last row of
each tile, so approximate percentiles first narrow down where those rows lie. Of
the few rows there the exact ones are found by counting, and every other row is
compared with them. Rows are never sorted, moved or joined by a growing key.

The steps are plain SQL, so that a lasting view can hold them as well.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

_ACCURACY = 10_000  # percentiles are off by one row in so many
_MARGIN = 3 / _ACCURACY


def tile_ctes(source: str, scores: Mapping[str, str], unique: str, tiles: int = 5, group: str = "0") -> str:
    """SQL of the CTE ``tile_ends`` (entry, ends) for the relation ``source``, with those it builds on.

    ``scores`` maps a score's name to the value it sorts by, lowest first: a number
    of up to four decimals, never null. Equal values are sorted by the integer
    column ``unique``. With ``group``, an expression with few values, rows are
    scored within its groups.
    """
    values = ", ".join(f"struct('{name}' AS score, CAST({value} AS DECIMAL(38,4)) AS value)"
                       for name, value in scores.items())
    cuts = range(tiles - 1)
    low = ", ".join(f"{max((k + 1) / tiles - _MARGIN, 0):.6f}D" for k in cuts)
    high = ", ".join(f"{min((k + 1) / tiles + _MARGIN, 1):.6f}D" for k in cuts)
    before = ", ".join(f"count_if(place < low[{k}])" for k in cuts)
    # ``place`` rises with value and id. Rounding may level neighbours, but never swaps them.
    return f"""tile_ids AS (SELECT min({unique}) AS first, max({unique}) - min({unique}) + 1D AS width FROM {source}),
tile_rows AS (
    SELECT {group} AS grp, score, value, {unique} AS id,
           CAST(value AS DOUBLE) * 10000 + ({unique} - (SELECT first FROM tile_ids)) / (SELECT width FROM tile_ids) AS place
    FROM {source} LATERAL VIEW inline(array({values})) v AS score, value),
tile_cuts AS (
    SELECT grp, score, count(*) AS n, percentile_approx(place, array({low}), {_ACCURACY}) AS low,
           percentile_approx(place, array({high}), {_ACCURACY}) AS high
    FROM tile_rows GROUP BY grp, score),
tile_before AS (
    SELECT /*+ BROADCAST(c) */ r.grp, r.score, max(c.n) AS n, array({before}) AS before
    FROM tile_rows r JOIN tile_cuts c ON r.grp <=> c.grp AND r.score = c.score GROUP BY r.grp, r.score),
tile_near AS (
    SELECT grp, score, cut, value, id, row_number() OVER (PARTITION BY grp, score, cut ORDER BY value, id) AS at
    FROM (SELECT /*+ BROADCAST(c) */ r.*, explode(filter(sequence(0, {tiles - 2}), k ->
                     r.place >= c.low[k] AND (r.place <= c.high[k] OR c.n < {_ACCURACY}))) AS cut
          FROM tile_rows r JOIN tile_cuts c ON r.grp <=> c.grp AND r.score = c.score)),
tile_ends AS (
    SELECT /*+ BROADCAST(b) */ struct(n.grp AS grp, n.score AS score) AS entry, collect_list(struct(value, id)) AS ends
    FROM tile_near n JOIN tile_before b ON n.grp <=> b.grp AND n.score = b.score
    WHERE before[cut] + at = (cut + 1) * (b.n div {tiles}) + least(cut + 1, b.n % {tiles})
    GROUP BY n.grp, n.score)"""


def tile_of(name: str, value: str, unique: str, tiles: int = 5, group: str = "0") -> str:
    """SQL of a row's tile for one score of ``tile_ctes``: one more than the tiles that end before it."""
    ends = f"""(SELECT map_from_entries(collect_list(struct(entry, ends))) FROM tile_ends)[
        struct({group} AS grp, '{name}' AS score)]"""
    row = f"struct(CAST({value} AS DECIMAL(38,4)) AS value, {unique} AS id)"
    return " + ".join(["1", *[f"CAST({ends}[{k}] < {row} AS INT)" for k in range(tiles - 1)]])


def with_tiles(df: DataFrame, scores: Mapping[str, str], unique: str, tiles: int = 5, group: str = "0") -> DataFrame:
    """``df`` with a column per score: its exact ``NTILE(tiles)`` by (value, ``unique``) within ``group``.

    ``df`` is read several times, so give it from a checkpoint or a table.
    """
    columns = ", ".join(f"{tile_of(name, value, unique, tiles, group)} AS {name}" for name, value in scores.items())
    return df.sparkSession.sql(f"WITH {tile_ctes('{rows}', scores, unique, tiles, group)}\nSELECT *, {columns} FROM {{rows}}",
                               rows=df)
