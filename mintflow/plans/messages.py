"""Message bodies decoded once into typed fields, stored by day with the success of their transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintflow.functions import json
from mintflow.functions.time import day
from mintflow.operators import writes
from mintflow.sources import Sources

KEYS = ("tx_id", "msg_index")
FIELDS = ("date", "block_height", "block_timestamp", "message_type", "signer", "from_address", "to_address", "coins")
COLUMNS = [*KEYS, *FIELDS, "copies", "successes", "successes_at_height"]
ROWS_PER_FILE = 1_000_000


def _coins(amount: Column) -> Column:
    """``amount`` as a list of coins: an array's elements, one object, or a bare scalar without a denom."""
    one = F.when(amount.isNotNull() & ~F.is_variant_null(amount), F.array(amount))

    def coin(c: Column) -> Column:
        plain = ~F.schema_of_variant(c).startswith("OBJECT")
        return F.struct(json.scalar(c, "$.denom").alias("denom"), F.when(plain, json.scalar(c)).otherwise(json.scalar(c, "$.amount")).alias("amount"))

    return F.transform(F.coalesce(json.items(amount), one), coin)


def decoded(messages: DataFrame) -> DataFrame:
    """One row per transaction and message index: its typed fields and ``copies``, the number of its rows.

    A body that is no valid JSON has no fields.  Text stays as written.  Of rows that
    share a key but differ, the first in order counts.
    """
    raw = ("block_height", "block_timestamp", "message_type", "message")
    once = messages.groupBy(*KEYS).agg(F.min(F.struct(*raw)).alias("row"), F.count("*").alias("copies")).select(*KEYS, "copies", "row.*")
    parsed = json.with_doc(once, "message", ("signer", "from_address", "to_address", "amount"), *KEYS, "copies", *raw[:-1])
    texts = [json.scalar(json.field("doc", name)).alias(name) for name in ("signer", "from_address", "to_address")]
    return parsed.select(*KEYS, day().alias("date"), *raw[:-1], *texts, _coins(json.field("doc", "amount")).alias("coins"), "copies")


def _with_successes(messages: DataFrame, transactions: DataFrame) -> DataFrame:
    """Messages with the number of successful rows of their transaction, at any height and at their own."""
    done = transactions.where("tx_code = 0").groupBy("tx_id", "block_height").agg(F.count("*").alias("n"))
    done = done.groupBy("tx_id").agg(F.sum("n").alias("all"), F.collect_list(F.struct("block_height", "n")).alias("heights"))
    own = F.aggregate(
        F.filter("heights", lambda h: h["block_height"] == F.col("block_height")), F.lit(0).cast("bigint"), lambda total, h: total + h["n"])
    return messages.join(done, "tx_id", "left").select(
        *messages.columns, F.coalesce("all", F.lit(0)).alias("successes"), F.coalesce(own, F.lit(0)).alias("successes_at_height"))


def refresh_messages(src: Sources, arrived: Sources, path: str, batch: str) -> DataFrame:
    """Bring the decoded messages at ``path`` up to date; returns them.

    ``src`` holds all rows known by now and ``arrived`` those that came since the last
    refresh.  Only new messages are decoded.  Stored ones take what newly arrived rows of
    ``transactions`` add to their successes; days without either aren't touched.  ``batch``
    names the refresh: run again under the same name, it changes nothing.
    """
    spark = src.spark
    new = _with_successes(decoded(arrived.tx_messages), src.transactions)
    if writes.table_exists(spark, path):
        stored = writes.read_table(spark, path)
        late = arrived.transactions.where("tx_code = 0").select("tx_id").distinct()
        days = [r.date for r in stored.join(late, "tx_id", "left_semi").select("date").union(
            arrived.tx_messages.select(day().alias("date"))).distinct().collect()]  # a few thousand at most
        kept = stored.where(F.col("date").isin(days))
        more = _with_successes(kept.drop("successes", "successes_at_height"), arrived.transactions).select(
            *KEYS, F.col("successes").alias("late"), F.col("successes_at_height").alias("late_at_height"))
        kept = kept.join(more, list(KEYS)).withColumns({
            "successes": F.col("successes") + F.col("late"), "successes_at_height": F.col("successes_at_height") + F.col("late_at_height")})
        new = kept.select(*COLUMNS).unionByName(new).groupBy(*KEYS).agg(
            F.min(F.struct(*FIELDS)).alias("row"), F.sum("copies").alias("copies"),
            F.max("successes").alias("successes"), F.max("successes_at_height").alias("successes_at_height"),
        ).select(*KEYS, "row.*", "copies", "successes", "successes_at_height")
    writes.replace_partitions(new.select(*COLUMNS), path, "date", ROWS_PER_FILE, batch=batch)
    return writes.read_table(spark, path)
