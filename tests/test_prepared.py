"""Transactions and messages stored once for many models."""

from mintflow.plans import users, volume
from mintflow.plans.prepared import prepared_sources


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def above_successes(plan: str) -> list[str]:
    """What lies between the scan of successful transactions and its join."""
    lines = plan.splitlines()
    at = next(n for n, line in enumerate(lines) if "successes_" in line and "Bucketed: true" in line)
    depth, found = lines[at].index("FileScan"), []
    for line in reversed(lines[:at]):
        own = len(line) - len(line.lstrip(" :+-"))
        if own < depth:
            if "Join" in line:
                return found
            found.append(line)
            depth = own
    raise AssertionError("no join")


def test_prepared_sources_need_no_parse_and_no_exchange(src01, tmp_path):
    spark = src01.spark
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with prepared_sources(src01, str(tmp_path)) as own:
            for build in (volume.usdc_daily_vol, volume.usdn_daily_vol, users.usdc_dau, users.usdn_dau):
                df = build(own)
                assert "from_json" not in df._jdf.queryExecution().optimizedPlan().toString()
                assert rows(df) == rows(build(src01)), build
            for build in (volume.usdc_daily_vol, users.usdc_dau):
                plan = build(own)._jdf.queryExecution().executedPlan().toString()
                assert not [line for line in above_successes(plan) if "Exchange" in line]
        assert not [t for t in spark.catalog.listTables() if t.name.startswith("successes_")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
