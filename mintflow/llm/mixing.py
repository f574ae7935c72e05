"""Mixing sources to target weights without sorting: nested histograms of hash tickets find thresholds.

Every row holds a ticket, a hash of its key.  A source that needs a part of its
words takes the rows whose tickets lie below a threshold.  Words are summed by
source and ticket bucket; only the bucket in which a source reaches its budget is
cut again, until it holds one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mintflow.llm.tables import stored

TICKET_BITS = 60
LEVEL_BITS = 12


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """``sizes(source, source_size)`` with each source's ``target``.

    Sources in code point order, null last, take the weights in turn and share the
    total by them.  No target exceeds ``max_repeats`` times its source's size; the
    excess goes to the others by weight.  Sorted by what they can take for each
    unit of weight, the sources that stop form a prefix, so one running sum finds
    the level of all others.  The windows see one row per source.
    """
    place = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    level = (F.sum("source_size").over(everyone) - F.coalesce(F.sum("most").over(before), F.lit(0))) / (
        F.sum("weight").over(by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    )
    return (
        sizes.withColumn("weight", F.get(cycle, (F.row_number().over(place) - 1) % len(weights)))
        .withColumn("most", F.col("source_size") * float(max_repeats))
        .withColumn("room", F.col("most") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("room"), F.struct("room", "level"))).over(everyone))
        .select("source", "source_size", F.least("most", F.coalesce(F.col("level.level") * F.col("weight"), "most")).alias("target"))
    )


def ticket_thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """``(source, threshold)``: the rows of ``rows(source, size, ticket)`` below it hold about ``budget`` words."""
    state = budgets.select("source", "budget", F.lit(0).cast("long").alias("prefix"), F.lit(0).cast("long").alias("below"))
    for bits in range(LEVEL_BITS, TICKET_BITS + 1, LEVEL_BITS):
        bucket = F.shiftright("ticket", TICKET_BITS - bits)
        own = state.withColumnRenamed("source", "own")
        inside = rows.join(own, F.col("source").eqNullSafe(F.col("own")) & (F.shiftright(bucket, LEVEL_BITS) == F.col("prefix")))
        sums = inside.groupBy("source", "budget", "below", bucket.alias("bucket")).agg(
            F.sum("size").alias("words"), F.count("*").alias("rows")
        )
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        reached = sums.withColumn("upto", F.col("below") + upto).where("upto > budget")
        state = stored(
            reached.groupBy("source").agg(F.min(F.struct("bucket", "budget", "upto", "words", "rows")).alias("b"))
            .select("source", "b.budget", F.col("b.bucket").alias("prefix"), (F.col("b.upto") - F.col("b.words")).alias("below"),
                    F.col("b.upto").alias("upto"), F.col("b.rows").alias("rows"))
        )
        if state.where("rows > 1").isEmpty():
            break
    nearer = (F.col("upto") - F.col("budget") < F.col("budget") - F.col("below")).cast("long")
    return state.select("source", F.shiftleft(F.col("prefix") + nearer, TICKET_BITS - bits).alias("threshold"))


def mix_sources(
    docs: DataFrame,
    size_column: str,
    source_column: str = "source",
    key_columns: Sequence[str] = ("doc_id",),
    weights: Sequence[float] = (5, 2, 1),
    max_repeats: int = 3,
) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``repeats``: how often the mix takes each row.

    A source whose target is 2.3 times its size takes every row twice and three
    tenths of its words once more.  ``repeats`` never exceeds ``max_repeats``, and
    reruns agree.

    A null size counts as 0 and a null source is a source of its own.  Rows equal in
    ``key_columns`` share a ticket, so the mix takes all of them or none.
    """
    added = ("source_size", "target", "repeats")
    docs = docs.drop(*added)
    ticket = F.shiftrightunsigned(F.xxhash64(*key_columns), 64 - TICKET_BITS)
    size = F.coalesce(F.col(size_column).cast("long"), F.lit(0))
    rows = stored(docs.select(F.col(source_column).alias("source"), size.alias("size"), ticket.alias("ticket")))
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = stored(targets.withColumn("whole", whole).withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size")))
    limits = ticket_thresholds(rows, targets.where("budget > 0")).toDF("limited", "threshold")
    plan = targets.join(limits, F.col("source").eqNullSafe(F.col("limited")), "left").select(
        F.col("source").alias("own"), "source_size", "target", "whole", F.coalesce("threshold", F.lit(0)).alias("threshold")
    )
    repeats = F.col("whole") + (F.col("ticket") < F.col("threshold")).cast("long")
    return (
        docs.select(F.struct(*docs.columns).alias("row"), F.col(source_column).alias("source"), ticket.alias("ticket"))
        .join(stored(plan), F.col("source").eqNullSafe(F.col("own")))
        .select("row.*", "source_size", "target", repeats.alias("repeats"))
    )
