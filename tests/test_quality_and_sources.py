"""Data-quality checks catch planted violations; source loading validates declared schemas."""

import datetime as dt

import pytest

from mintflow.operators import quality as q
from mintflow.operators.writes import write_table
from mintflow.plans import jobs, quality
from mintflow.sources import SchemaMismatch, Sources, conform, load_sources
from tests.builders import sources
from tests.conftest import data_dir


def test_checks_find_planted_violations(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (None, "c"), (2, None)], "k int, v string")
    assert q.not_null_violations(df, "k").count() == 2
    assert {tuple(r) for r in q.unique_violations(df, "k").collect()} == {(1, 2)}
    assert {tuple(r) for r in q.unique_combination_violations(df, ["k", "v"]).collect()} == {(None, "c", 2)}
    counts = {r.column_name: (r.null_rows, r.total_rows) for r in q.null_counts(df, "t").collect()}
    assert counts == {"k": (2, 5), "v": (1, 5)}


def test_declared_tests_report_failures(spark):
    good = {"date": dt.date(2025, 3, 1)}
    outputs = {
        "usdn_circulating_supply": spark.createDataFrame([(dt.date(2025, 3, 1),), (dt.date(2025, 3, 1),), (None,)], "date date"),
        "usdc_circulating_supply": spark.createDataFrame([(None,)], "updated_at timestamp"),
        "usdn_daily_mints": spark.createDataFrame([tuple(good.values())], "date date"),
        "usdn_daily_burns": spark.createDataFrame([tuple(good.values())], "date date"),
        "usdn_daily_yields": spark.createDataFrame([(None,)], "date date"),
    }
    pairs = spark.createDataFrame([(1, dt.date(2025, 1, 1)), (1, dt.date(2025, 1, 1))], "block_number bigint, block_date date")
    for m in ("block_tx_counts_merge", "block_tx_counts_delete_insert", "block_tx_counts_append"):
        outputs[m] = pairs
    got = {(r.model, r.test): r.failures for r in quality.declared_tests(outputs).collect()}
    assert got[("usdn_circulating_supply", "unique")] == 1
    assert got[("usdn_circulating_supply", "not_null")] == 1
    assert got[("usdc_circulating_supply", "not_null")] == 1
    assert got[("usdn_daily_mints", "not_null")] == 0
    assert got[("usdn_daily_yields", "not_null")] == 1
    assert got[("block_tx_counts_append", "unique_combination")] == 1
    assert len(got) == 9


def test_declared_tests_run_on_stored_outputs(spark, src01, tmp_path):
    as_of = dt.datetime(2025, 6, 30, 8)
    rows = jobs.declared_data_tests(src01, str(tmp_path / "clean"), as_of).collect()
    assert len(rows) == 9 and all(r.failures == 0 for r in rows)
    # a repeated key planted in the stored table survives the append runs and is reported
    planted = spark.createDataFrame([(1, dt.date(2025, 1, 1), 3)] * 2, "block_number bigint, block_date date, total_tx_per_block bigint")
    write_table(planted, str(tmp_path / "planted" / "block_tx_counts_append"), "block_date")
    with pytest.warns(UserWarning, match="block_tx_counts_append"):
        rows = jobs.declared_data_tests(src01, str(tmp_path / "planted"), as_of).collect()
    assert {r.model: r.failures for r in rows if r.failures} == {"block_tx_counts_append": 1}


def test_missing_or_mistyped_column_fails_with_names(spark):
    df = spark.createDataFrame([("a", 1)], "tx_id string, block_height int")
    with pytest.raises(SchemaMismatch, match="transactions.*block_timestamp"):
        conform(df, "transactions")
    bad = spark.createDataFrame([("a", "x")], "hash string, block_number string")
    with pytest.raises(SchemaMismatch, match="chain_transactions.*block_number"):
        conform(bad, "chain_transactions")


def test_load_sources_counts_every_row(spark, duck01):
    got = {r.table_name: r.row_count for r in load_sources(Sources(spark, data_dir("sf0.01"))).collect()}
    for name, n in got.items():
        assert n == duck01.sql(f"SELECT COUNT(*) FROM {name}").fetchall()[0][0]
    assert len(got) == 8


def test_odd_tables_load_and_profile(spark):
    src = Sources(spark, data_dir("odd"))
    rows = quality.dq_null_counts(src).collect()
    promised = {("transactions", "tx_id"), ("tx_messages", "message"), ("chain_transactions", "hash")}
    assert all(r.null_rows == 0 for r in rows if (r.table_name, r.column_name) in promised)
    assert any(r.null_rows > 0 for r in rows)


def test_empty_sources_give_empty_marts(spark):
    from mintflow.plans import users, volume
    src = sources(spark)
    assert volume.usdc_daily_vol(src).count() == 0
    assert users.usdn_dau(src).count() == 0


def test_column_lost_between_reads_fails(spark, tmp_path):
    path = f"{tmp_path}/chain_transactions.parquet"
    full = spark.read.parquet(f"{data_dir('sf0.001')}/chain_transactions.parquet").limit(5)
    full.write.parquet(path)
    assert Sources(spark, str(tmp_path)).chain_transactions.count() == 5
    full.drop("block_date").write.mode("overwrite").parquet(path)
    with pytest.raises(SchemaMismatch, match="chain_transactions: declared column block_date"):
        Sources(spark, str(tmp_path)).chain_transactions


def test_table_without_declared_column_fails_on_first_read(spark, tmp_path):
    root = str(tmp_path)
    spark.createDataFrame([("a",)], "tx_id string").write.parquet(f"{root}/transactions.parquet")
    with pytest.raises(SchemaMismatch, match="transactions"):
        Sources(spark, root).transactions
    with pytest.raises(SchemaMismatch, match="transactions"):
        Sources(spark, root).transactions
