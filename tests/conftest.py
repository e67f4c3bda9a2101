"""Shared fixtures: one local Spark session and DuckDB views of the tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from chartlake.session import build_session

TABLES = ["trending_snapshots", "video_payloads", "channel_payloads", "csv_exports",
          "scoring_requests", "keyword_lexicon"]


def tables_dir(scale: str = "sf0.01") -> str:
    """Folder of the stored tables at a scale, below TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    s = build_session(master="local[4]", shuffle_partitions=8, driver_memory="6g")
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        s.sparkContext.setCheckpointDir(work)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def base() -> str:
    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(base):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    yield con
    con.close()
