import math
import os

import duckdb
import pytest

from mintflow.session import local_session
from mintflow.sources import SOURCE_SCHEMAS, Sources

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(DATA_DIR, scale)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="mintflow-tests")
    yield session


@pytest.fixture(scope="session")
def src01(spark):
    return Sources(spark, data_dir("sf0.01"))


@pytest.fixture(scope="session")
def duck01():
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir('sf0.01')}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    return v


def assert_same_rows(actual, expected, rel=1e-12):
    """Order-insensitive comparison of row tuples; floats compared with a relative tolerance."""
    a = sorted((tuple(r) for r in actual), key=lambda r: tuple(map(lambda x: (x is None, str(_norm(x))), r)))
    b = sorted((tuple(r) for r in expected), key=lambda r: tuple(map(lambda x: (x is None, str(_norm(x))), r)))
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (ra, rb)
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (ra, rb)
            else:
                assert x == y, (ra, rb)
