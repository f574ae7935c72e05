"""Write strategies, lookback windows, versioned tables and compaction, on small made-up tables."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from mintflow.operators import writes
from mintflow.plans import blocks
from tests.builders import sources

D = dt.date
SCHEMA = "block_number bigint, block_date date, total_tx_per_block bigint"
KEYS = ["block_number", "block_date"]


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


def _stored(spark, path):
    writes.write_table(
        spark.createDataFrame([(1, D(2024, 1, 29), 4), (2, D(2024, 1, 30), 1), (4, D(2024, 1, 30), 9)], SCHEMA), path, "block_date")


def _batch(spark):
    return spark.createDataFrame([(2, D(2024, 1, 30), 3), (3, D(2024, 1, 30), 2)], SCHEMA)


def _counts(df):
    return {r.block_number: r.total_tx_per_block for r in df.collect()}


def window():
    return F.col("block_date") >= F.lit(D(2024, 1, 30))


@pytest.mark.parametrize("strategy,expected", [
    (writes.write_merge, {1: 4, 2: 3, 3: 2, 4: 9}),
    (writes.write_delete_insert, {1: 4, 2: 3, 3: 2, 4: 9}),
    (writes.write_append_new, {1: 4, 2: 1, 3: 2, 4: 9}),
])
def test_keyed_writes(spark, folder, strategy, expected):
    path = os.path.join(folder, "t")
    _stored(spark, path)
    assert _counts(strategy(_batch(spark), path, KEYS, "block_date", window())) == expected
    # Running the same batch again changes nothing.
    assert _counts(strategy(_batch(spark), path, KEYS, "block_date", window())) == expected


def test_merge_rejects_repeated_batch_keys(spark, folder):
    path = os.path.join(folder, "t")
    _stored(spark, path)
    batch = spark.createDataFrame([(2, D(2024, 1, 30), 3), (2, D(2024, 1, 30), 5)], SCHEMA)
    with pytest.raises(writes.DuplicateBatchKeys):
        writes.write_merge(batch, path, KEYS, "block_date", window())
    assert _counts(writes.read_table(spark, path)) == {1: 4, 2: 1, 4: 9}


def test_delete_insert_predicate_limits_deletes(spark, folder):
    path = os.path.join(folder, "t")
    _stored(spark, path)
    batch = spark.createDataFrame([(1, D(2024, 1, 29), 7)], SCHEMA)
    out = writes.write_delete_insert(batch, path, KEYS, "block_date", window())
    # The stored row is outside the predicate window, so it stays next to the batch row.
    assert sorted(r.total_tx_per_block for r in out.where("block_number = 1").collect()) == [4, 7]


def chain(*days):
    return [{"hash": f"0x{i}", "block_number": i, "block_time": dt.datetime.combine(d, dt.time(1)), "block_date": d, "gas_used": 1}
            for i, d in enumerate(days)]


@pytest.mark.parametrize("as_of,kept", [
    (dt.datetime(2024, 1, 30, 8), {D(2024, 1, 30)}),
    (dt.datetime(2024, 1, 30, 0), {D(2024, 1, 29), D(2024, 1, 30)}),
])
def test_lookback_compares_midnight_with_instant(spark, as_of, kept):
    src = sources(spark, chain_transactions=chain(D(2024, 1, 28), D(2024, 1, 29), D(2024, 1, 30)))
    assert {r.block_date for r in blocks.block_tx_counts(src, as_of, 1).collect()} == kept


def test_incremental_block_counts(spark, folder):
    days = [D(2024, 1, 20) + dt.timedelta(days=i) for i in range(11)]
    src = sources(spark, chain_transactions=chain(*days, days[-1], days[-1]))
    for strategy in ("merge", "delete_insert", "append"):
        target = os.path.join(folder, strategy)
        first = blocks.refresh_block_tx_counts(src, target, strategy, dt.datetime(2024, 1, 29, 8))
        assert {r.block_date for r in first.collect()} == set(days[3:])
        out = blocks.refresh_block_tx_counts(src, target, strategy, dt.datetime(2024, 1, 30, 8))
        assert out.columns == ["block_number", "block_date", "total_tx_per_block"]
        assert {r.block_date for r in out.collect()} == set(days[3:])
        assert out.groupBy(*KEYS).count().where("count > 1").count() == 0


def test_unfinished_version_is_ignored(spark, folder):
    path = os.path.join(folder, "v")
    writes.write_table(spark.range(3), path)
    os.makedirs(os.path.join(path, "_v=00000002"))
    assert writes.read_table(spark, path).count() == 3
    assert writes.write_table(spark.range(5), path).count() == 5
    assert writes.read_table(spark, path).count() == 5


def test_failed_rebuild_keeps_the_table(spark, folder):
    path = os.path.join(folder, "t")
    writes.write_table(spark.range(3).select(F.col("id").cast("string")), path)
    bad = spark.createDataFrame([("1",), ("x",)], "id string").select(F.col("id").cast("long").cast("string"))
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        writes.write_table(bad, path)
    assert sorted(r.id for r in writes.read_table(spark, path).collect()) == ["0", "1", "2"]


@pytest.mark.parametrize("strategy", [writes.write_merge, writes.write_delete_insert, writes.write_append_new])
def test_write_that_stops_between_partitions_changes_nothing(spark, folder, strategy):
    path, days = os.path.join(folder, "t"), [D(2024, 1, 29), D(2024, 1, 30)]
    _stored(spark, path)
    batch = spark.createDataFrame([(1, days[0], 7), (2, days[1], 3), (3, days[1], 2)], SCHEMA)
    before = _counts(writes.read_table(spark, path))
    finished = _counts(strategy(batch, path, KEYS, "block_date"))
    (change,) = (f for f in os.listdir(path) if f.startswith("_v=00000002"))
    # the same change once more, stopped when none, one and all of its partitions were in place
    for n, stop in enumerate(([], days[1:], days)):
        again = os.path.join(folder, f"stopped{n}")
        shutil.copytree(path, again, ignore=lambda at, names: [
            x for x in names if at.endswith(change) and (x.endswith("_SUCCESS") or x[11:] in [str(d) for d in days if d not in stop])])
        assert _counts(writes.read_table(spark, again)) == before
        assert _counts(strategy(batch, again, KEYS, "block_date")) == finished


def test_partitions_can_lose_their_rows_and_get_more(spark, folder):
    path = os.path.join(folder, "t")
    _stored(spark, path)
    writes.add_rows(_batch(spark), path, "block_date", batch="b1")
    writes.add_rows(_batch(spark), path, "block_date", batch="b1")
    assert writes.read_table(spark, path).count() == 5
    writes.replace_partitions(_batch(spark).limit(0), path, "block_date", emptied=[D(2024, 1, 30)])
    out = writes.read_table(spark, path)
    assert _counts(out) == {1: 4} and out.columns == _batch(spark).columns
    writes.replace_partitions(_batch(spark).limit(0), path, "block_date", emptied=[D(2024, 1, 29)])
    assert writes.read_table(spark, path).count() == 0


def test_many_changes_are_put_together(spark, folder, monkeypatch):
    monkeypatch.setattr(writes, "MOST_CHANGES", 2)
    path = os.path.join(folder, "t")
    _stored(spark, path)
    for n in range(5, 9):
        writes.replace_partitions(spark.createDataFrame([(n, D(2024, 1, 30), n)], SCHEMA), path, "block_date")
        assert _counts(writes.read_table(spark, path)) == {1: 4, n: n}
    assert len(writes._current(spark, path)) == 3


@pytest.mark.parametrize("strategy", [writes.write_merge, writes.write_delete_insert, writes.write_append_new])
def test_first_build_runs_again_after_a_stop(spark, folder, strategy):
    path = os.path.join(folder, "t")
    os.makedirs(os.path.join(path, "_v=00000001", "_temporary"))
    assert not writes.table_exists(spark, path)
    assert _counts(strategy(_batch(spark), path, KEYS, "block_date", window())) == {2: 3, 3: 2}


def files_and_rows(df):
    return {r.f: r["count"] for r in df.select(F.input_file_name().alias("f")).groupBy("f").count().collect()}


def test_compaction_keeps_rows_and_serves_readers(spark, folder):
    path = os.path.join(folder, "t")
    df = spark.range(500).select(F.col("id"), (F.col("id") % 7).alias("day"))
    small = writes.write_table(df.union(df.limit(10)), path, "day", rows_per_file=5)
    rows, files = sorted(map(tuple, small.collect())), files_and_rows(small)
    writes.compact(spark, path, "day", 40, F.col("day") == 3)
    part = files_and_rows(writes.read_table(spark, path))
    assert {f for f in files if "day=3" not in f} == {f for f in part if "day=3" not in f}
    assert len([f for f in part if "day=3" in f]) < len([f for f in files if "day=3" in f])
    writes.compact(spark, path, "day", 40)
    read = writes.read_table(spark, path)
    assert sorted(map(tuple, read.collect())) == rows
    assert len(files_and_rows(read)) < len(files) / 3 and max(files_and_rows(read).values()) <= 40


def test_repeated_key_in_a_stored_table_is_reported(spark, folder):
    planted = spark.createDataFrame([(1, D(2024, 1, 30), 3), (1, D(2024, 1, 30), 5)], SCHEMA)
    writes.write_table(planted, os.path.join(folder, "t"), "block_date")
    src = sources(spark, chain_transactions=chain(D(2024, 1, 30), D(2024, 1, 30)))
    with pytest.warns(UserWarning, match="block_number,block_date: 1"):
        blocks.refresh_block_tx_counts(src, os.path.join(folder, "t"), "append", dt.datetime(2024, 1, 30, 8))
