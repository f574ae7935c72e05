"""Small source tables for tests: rows given as dicts, missing columns NULL, declared schemas."""

from __future__ import annotations

import datetime as dt

from mintflow.sources import SOURCE_SCHEMAS, Sources


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def sources(spark, **tables: list[dict]) -> Sources:
    """Sources holding the given rows; every other table is empty."""
    frames = {}
    for name, schema in SOURCE_SCHEMAS.items():
        rows = tables.get(name, [])
        frames[name] = spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
    return Sources(spark, frames=frames)


def ok(*tx_ids: str, code: int = 0, height: int | None = None) -> list[dict]:
    return [{"tx_id": t, "tx_code": code, "block_height": height, "block_timestamp": ts("2025-01-01")} for t in tx_ids]
