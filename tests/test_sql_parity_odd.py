"""Reference-SQL parity on the tables with nulls, repeated rows and repeated
keys, and on dashboard figures with filters chosen."""

from __future__ import annotations

import os

import duckdb
import pytest

from chartlake import jobs
from chartlake.plans import dashboard_sql

from compare import assert_same
from conftest import TABLES
from test_sql_parity import CASES


@pytest.fixture(scope="module")
def odd_base() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def odd_duck(odd_base):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd_base}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables_match_sql(spark, odd_base, odd_duck, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd_base), odd_duck.sql(sql).df())


FILTERED = {
    "unique_videos": (jobs.unique_videos, dashboard_sql.UNIQUE_VIDEOS_SQL),
    "kpi_cards": (jobs.kpi_cards, dashboard_sql.KPI_CARDS_SQL),
    "category_counts": (jobs.category_counts, dashboard_sql.CATEGORY_COUNTS_SQL),
    "country_counts": (jobs.country_counts, dashboard_sql.COUNTRY_COUNTS_SQL),
    "top_channels": (jobs.top_channels, dashboard_sql.TOP_CHANNELS_SQL),
    "trending_timeline": (jobs.trending_timeline, dashboard_sql.TRENDING_TIMELINE_SQL),
    "views_histogram": (jobs.views_histogram, dashboard_sql.VIEWS_HISTOGRAM_SQL),
}


@pytest.mark.parametrize("country,category", [("IN", "All"), ("All", "10"), ("US", "24"), ("XX", "All")])
@pytest.mark.parametrize("name", sorted(FILTERED))
def test_filtered_dashboard_matches_sql(spark, base, duck, name, country, category):
    job, sql = FILTERED[name]
    conds = []
    if country != "All":
        conds.append(f"video_trending_country = '{country}'")
    if category != "All":
        conds.append(f"video_category_id = '{category}'")
    filtered = f"(SELECT * FROM trending_snapshots WHERE {' AND '.join(conds)}) AS trending_snapshots"
    want = duck.sql(sql.replace("FROM trending_snapshots", f"FROM {filtered}")).df()
    assert_same(job(spark, base, country, category), want)
