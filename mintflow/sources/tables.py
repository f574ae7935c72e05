"""Source scans: one Parquet table per name under a root folder."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mintflow.functions.time import ts_literal
from mintflow.sources.schemas import SOURCE_SCHEMAS

# Stored types accepted for a declared type, converted by a lossless cast.
_WIDENING = {
    T.LongType: (T.IntegerType, T.ShortType, T.ByteType),
    T.IntegerType: (T.ShortType, T.ByteType),
    T.TimestampNTZType: (T.TimestampType,),
    T.DateType: (),
    T.StringType: (),
}


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or stores it with an incompatible type."""


def _compatible(declared: T.DataType, stored: T.DataType) -> bool:
    if stored == declared:
        return True
    return isinstance(stored, _WIDENING.get(type(declared), ()))


def conform(df: DataFrame, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Select the declared columns of table ``name``, failing on a missing or mistyped one.

    Extra columns are dropped; no row is filtered, trimmed or de-duplicated.
    Zoned timestamps are read as UTC wall-clock time (the session zone is UTC).
    """
    schema = schema or SOURCE_SCHEMAS[name]
    stored = {f.name: f.dataType for f in df.schema.fields}
    cols: list[Column] = []
    for field in schema.fields:
        if field.name not in stored:
            raise SchemaMismatch(f"table {name}: declared column {field.name} is missing")
        kind = stored[field.name]
        if not _compatible(field.dataType, kind):
            raise SchemaMismatch(
                f"table {name}: column {field.name} is {kind.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
        col = F.col(field.name)
        cols.append(col if kind == field.dataType else col.cast(field.dataType).alias(field.name))
    return df.select(*cols)


class Sources:
    """The chain's source tables, read from ``{root}/{name}.parquet``.

    Tables may also be given as DataFrames (``frames``), which is how streaming
    micro-batches and tests supply their input.  Each table is read once per
    ``Sources`` object and is checked against its declared schema.

    ``day_column`` names the column by whose UTC day the tables are partitioned, if they
    are.  Every bound on time then selects partitions, too.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, frames: dict[str, DataFrame] | None = None, day_column: str | None = None
    ):
        self.spark = spark
        self.root = root
        self.day_column = day_column
        self._frames: dict[str, DataFrame] = {}
        self._load: Callable[[str], DataFrame] = self._read
        for name, df in (frames or {}).items():
            self._frames[name] = self._conform(df, name)

    def path(self, name: str) -> str:
        if self.root is None:
            raise KeyError(f"no table {name} was given and no root folder is set")
        return os.path.join(self.root, f"{name}.parquet")

    def _conform(self, df: DataFrame, name: str) -> DataFrame:
        """The declared columns, and the day by which the table is partitioned."""
        if self.day_column not in df.columns:
            return conform(df, name)
        return conform(df, name, T.StructType([*SOURCE_SCHEMAS[name], T.StructField(self.day_column, T.DateType())]))

    def _frame(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._load(name)
        return self._frames[name]

    def table(self, name: str) -> DataFrame:
        df = self._frame(name)
        return df.drop(self.day_column) if self.day_column else df

    def _read(self, name: str) -> DataFrame:
        return self._conform(self.spark.read.parquet(self.path(name)), name)

    def with_frames(self, **frames: DataFrame) -> Sources:
        """A copy that uses the given DataFrames for some tables."""
        out = Sources(self.spark, self.root, day_column=self.day_column)
        out._frames, out._load = dict(self._frames), self._load
        for name, df in frames.items():
            out._frames[name] = self._conform(df, name)
        return out

    def with_stored(self, **frames: DataFrame) -> Sources:
        """A copy that reads some tables in a form made for its jobs: fewer rows or columns, or parsed bodies."""
        out = self.with_frames()
        out._frames |= frames
        return out

    def _where(self, time: Callable[[Column], Column], day: Callable[[Column], Column], whole: Sequence[str]) -> Sources:
        """A copy whose tables, but for those left ``whole``, hold only rows of these times, which lie on these days."""
        out = Sources(self.spark, self.root, day_column=self.day_column)

        def bounded(name: str) -> DataFrame:
            df = self._frame(name)
            if name in whole:
                return df
            if self.day_column in df.columns:
                df = df.where(day(F.col(self.day_column)))
            return df.where(time(F.col("block_time" if name == "chain_transactions" else "block_timestamp")))

        out._load = bounded
        return out

    def within(self, start: Column | None = None, end: Column | None = None, whole: Sequence[str] = ("transactions",)) -> Sources:
        """A copy whose tables hold only rows with ``start <= block time < end``.

        ``transactions`` is left whole by default: a fact's success row may be stamped later.
        The bounds are literals, so they reach the Parquet scans.  A table is opened
        when a job first asks for it.
        """
        def bounds(x: Column, first: Column | None, last: Column | None, before: bool) -> Column:
            out = F.lit(True) if first is None else x >= first
            return out if last is None else out & (x < last if before else x <= last)

        days = [None if x is None else F.to_date(x) for x in (start, end)]
        return self._where(lambda t: bounds(t, start, end, True), lambda d: bounds(d, *days, False), whole)

    def on_days(self, days: Iterable[dt.date], whole: Sequence[str] = ("transactions",), other: bool = False) -> Sources:
        """A copy whose tables hold only rows of the given UTC days, or with ``other`` only those of all other days."""
        spans: list[list[dt.date]] = []
        for day in sorted(set(days)):
            if spans and spans[-1][1] == day:
                spans[-1][1] = day + dt.timedelta(days=1)
            else:
                spans.append([day, day + dt.timedelta(days=1)])

        def inside(x: Column, literal: Callable[[dt.date], Column]) -> Column:
            found = reduce(lambda a, b: a | b, ((x >= literal(a)) & (x < literal(b)) for a, b in spans), F.lit(False))
            return ~found if other else found

        return self._where(lambda t: inside(t, ts_literal), lambda d: inside(d, F.lit), whole)

    def days(self, name: str, start: dt.date | dt.datetime) -> DataFrame:
        """``(date)``: the UTC days from ``start`` on, on which table ``name`` has a row.

        In a table partitioned by day, they come from the partitions and no column is read.
        """
        df = self._frame(name)
        midnight = not isinstance(start, dt.datetime) or start.time() == dt.time()
        if self.day_column in df.columns and midnight:
            first = start.date() if isinstance(start, dt.datetime) else start
            return df.where(F.col(self.day_column) >= F.lit(first)).select(F.col(self.day_column).alias("date")).distinct()
        return df.where(F.col("block_timestamp") >= ts_literal(start)).select(F.to_date("block_timestamp").alias("date")).distinct()

    @property
    def transactions(self) -> DataFrame:
        return self.table("transactions")

    @property
    def tx_messages(self) -> DataFrame:
        return self.table("tx_messages")

    @property
    def message_events(self) -> DataFrame:
        return self.table("message_events")

    @property
    def block_events(self) -> DataFrame:
        return self.table("block_events")

    @property
    def bridge_transfers(self) -> DataFrame:
        return self.table("bridge_transfers")

    @property
    def cctp_transactions(self) -> DataFrame:
        return self.table("cctp_transactions")

    @property
    def swaps(self) -> DataFrame:
        return self.table("swaps")

    @property
    def chain_transactions(self) -> DataFrame:
        return self.table("chain_transactions")


def load_sources(src: Sources) -> DataFrame:
    """Row count of each source table, read with its declared schema.

    The counts run as one job: a union of per-table global counts, so only
    eight numbers reach the driver.
    """
    counts = [
        src.table(name).groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in SOURCE_SCHEMAS
    ]
    return reduce(DataFrame.unionByName, counts)
