"""Reading the raw tables into one bundle of lazy DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.sources.schemas import ALL_SCHEMAS, SCHEMAS


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or holds it in an unreadable type."""


def table_location(location: str, table: str, fmt: str = "parquet") -> str:
    """Where a table lives under a folder: ``<location>/<table>.<fmt>``."""
    return f"{location.rstrip('/')}/{table}.{fmt}"


def conform(df: DataFrame, schema: StructType, table: str = "table") -> DataFrame:
    """Select the declared columns in declared order, cast to the declared types.

    A missing column raises ``SchemaMismatch``. Only safe casts are allowed: a
    column of the declared type passes untouched (the cast folds away, so column
    pruning and filter pushdown still reach the scan), and a narrower numeric or
    a timestamp of another kind is widened. Anything else is a mismatch.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for field in schema.fields:
        if field.name not in present:
            raise SchemaMismatch(f"{table}: column {field.name} is missing")
        have = present[field.name]
        if have != field.dataType and not _castable(have, field.dataType):
            raise SchemaMismatch(
                f"{table}: column {field.name} is {have.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
        c = F.col(field.name)
        out.append((c if have == field.dataType else c.cast(field.dataType)).alias(field.name))
    return df.select(*out)


def _castable(have, want) -> bool:
    from pyspark.sql.types import (
        ByteType,
        DecimalType,
        IntegerType,
        LongType,
        ShortType,
        TimestampNTZType,
        TimestampType,
    )

    integral = (ByteType, ShortType, IntegerType, LongType)
    rank = {ByteType: 1, ShortType: 2, IntegerType: 3, LongType: 4}
    if isinstance(want, integral) and isinstance(have, integral):
        return rank[type(have)] <= rank[type(want)]
    if isinstance(want, DecimalType):
        if isinstance(have, DecimalType):
            return (have.scale <= want.scale
                    and have.precision - have.scale <= want.precision - want.scale)
        if isinstance(have, integral):
            return True
    if isinstance(want, TimestampNTZType) and isinstance(have, TimestampType):
        return True
    return False


def source_scan(spark: SparkSession, location: str, table: str, fmt: str = "parquet",
                validate: bool = False) -> DataFrame:
    """Read one raw table from ``location`` with its declared schema.

    ``location`` is a folder or, with the format ``catalog``, a database.

    By default the declared schema is given to the reader, so no file footer is
    opened to infer one and only the projected columns are ever read. With
    ``validate`` the files' own schema is inferred and checked against the
    declaration first (``SchemaMismatch`` on a missing or unreadable column).
    """
    schema = ALL_SCHEMAS[table]
    if fmt == "catalog":
        return conform(spark.table(f"{location}.{table}"), schema, table)
    path = table_location(location, table, fmt)
    if validate:
        return conform(spark.read.format(fmt).load(path), schema, table)
    return spark.read.format(fmt).schema(schema).load(path)


class Sources:
    """The nine raw tables of one sales database, and its shipments, each a lazy DataFrame.

    Tables given as DataFrames are used as they are; the others are read on first
    use through ``loader``, so a job opens only the tables it touches.
    """

    TABLES = tuple(SCHEMAS)

    def __init__(self, loader=None, **frames: DataFrame):
        unknown = set(frames) - set(ALL_SCHEMAS)
        if unknown:
            raise TypeError(f"unknown tables: {sorted(unknown)}")
        self._loader = loader
        self._frames = dict(frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in ALL_SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            if self._loader is None:
                raise AttributeError(f"table {name} was not given")
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def items(self):
        return [(name, getattr(self, name)) for name in self.TABLES]


def load_sources(spark: SparkSession, location: str, fmt: str = "parquet", validate: bool = False) -> Sources:
    """The nine tables of one folder holding ``<table>.<fmt>`` for each, read on demand.

    With the format ``catalog``, ``location`` names a database that holds them.
    """
    return Sources(lambda table: source_scan(spark, location, table, fmt, validate))
