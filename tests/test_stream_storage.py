"""Batch-keyed stream storage: rollups stand for the batches they fold, and reads stop at a batch."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mintflow.streaming import common
from mintflow.streaming.common import batch_folder, read_batches, roll_up, rollup_due, write_batch

SCHEMA = "date date, n bigint"


def _sum(df):
    return df.groupBy("date").agg(F.sum("n").alias("n"))


def _totals(df):
    return {r.date: r.n for r in _sum(df).collect()}


def test_rollups_keep_sums_and_bound_reads(spark, tmp_path):
    root = str(tmp_path)
    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    expected = {d1: 0, d2: 0}
    for b in range(7):
        rows = [(d1, b + 1), (d2, 10 * b)]
        for d, n in rows:
            expected[d] += n
        write_batch(spark.createDataFrame(rows, SCHEMA), root, "deltas", b)
        upto = rollup_due(b, 3)
        if upto is not None:
            roll_up(spark, root, "deltas", SCHEMA, upto, _sum)
    assert _totals(read_batches(spark, root, "deltas", SCHEMA)) == expected
    # Rows of batches before 4: 1+2+3+4 and 0+10+20+30.
    assert _totals(read_batches(spark, root, "deltas", SCHEMA, before=4)) == {d1: 10, d2: 60}
    assert _totals(read_batches(spark, root, "deltas", SCHEMA, before=0)) == {}
    # The full read uses the rollup up to batch 6 and batch 6 only.
    files = read_batches(spark, root, "deltas", SCHEMA).inputFiles()
    assert all("upto=0000000006" in f or "batch=0000000006" in f for f in files)


def test_rollup_is_written_once_and_unfinished_ones_are_ignored(spark, tmp_path):
    root = str(tmp_path)
    for b in range(2):
        write_batch(spark.createDataFrame([(dt.date(2025, 1, 1), 1)], SCHEMA), root, "deltas", b)
    # A rollup folder without a success marker, as a stopped run leaves it.
    spark.createDataFrame([(dt.date(2025, 1, 1), 999)], SCHEMA).write.parquet(f"{root}/deltas/upto=0000000002-stopped")
    (tmp_path / "deltas" / "upto=0000000002-stopped" / "_SUCCESS").unlink()
    assert _totals(read_batches(spark, root, "deltas", SCHEMA)) == {dt.date(2025, 1, 1): 2}
    roll_up(spark, root, "deltas", SCHEMA, 2, _sum)
    roll_up(spark, root, "deltas", SCHEMA, 2, _sum)
    done = [p for p in (tmp_path / "deltas").iterdir() if p.name.startswith("upto=") and (p / "_SUCCESS").exists()]
    assert len(done) == 1
    assert _totals(read_batches(spark, root, "deltas", SCHEMA)) == {dt.date(2025, 1, 1): 2}


def test_partitioned_batches_read_with_their_day(spark, tmp_path):
    root = str(tmp_path)
    pairs = spark.createDataFrame([("a", dt.date(2025, 1, 1)), ("b", dt.date(2025, 1, 2))], "address string, date date")
    schema = "address string, date date"
    pairs.write.partitionBy("date").parquet(batch_folder(root, "pairs", 0))
    spark.createDataFrame([], schema).write.partitionBy("date").parquet(batch_folder(root, "pairs", 1))
    roll_up(spark, root, "pairs", schema, 2, lambda d: d.distinct(), partition_by="date")
    more = spark.createDataFrame([("c", dt.date(2025, 1, 2))], schema)
    more.write.partitionBy("date").parquet(batch_folder(root, "pairs", 2))
    more.write.partitionBy("date").parquet(batch_folder(root, "pairs", 3))
    got = read_batches(spark, root, "pairs", schema, partition_by="date").where(F.col("date") == dt.date(2025, 1, 2))
    assert sorted(tuple(r) for r in got.collect()) == [("b", dt.date(2025, 1, 2)), ("c", dt.date(2025, 1, 2)), ("c", dt.date(2025, 1, 2))]


@pytest.mark.parametrize("keys", [["tx_id"], ["tx_id", "block_height"]])
def test_facts_meet_each_transaction_once_in_any_order(spark, tmp_path, keys):
    """Made-up batches: a transaction comes later, earlier, twice, failed or never; a replayed batch changes nothing."""
    fact, tx, free = "tx_id string, block_height long, n int", "tx_id string, block_height long, tx_code int", "n int"
    batches = [
        ([("late", 1, 1), ("twice", 2, 2), ("never", 9, 3)], [("early", 3, 0), ("twice", 2, 0)], [(10,)]),
        ([("early", 3, 4), ("failed", 4, 5)], [("late", 1, 0), ("failed", 4, 1)], []),
        ([("late", 1, 6)], [("twice", 2, 0)], [(11,)]),
    ]
    found = []
    for batch_id in (0, 1, 1, 2):
        facts, txs, others = (spark.createDataFrame(r, s) for r, s in zip(batches[batch_id], (fact, tx, free)))
        rows = common.to_join(facts.select(*keys, "n"), txs, keys, others)
        joined = common.join_arrived(spark, rows, str(tmp_path), batch_id, keys, rollup_every=2)
        found.append(sorted(r.n for r in joined.collect()))
    assert found == [[2, 10], [1, 4], [1, 4], [2, 6, 11]]
