"""Every query with reference SQL returns what the SQL returns (DuckDB)."""

from __future__ import annotations

import pytest

from chartlake import jobs
from chartlake.plans import dashboard_sql, features_sql, ingest_sql, labels_sql, trends_sql

from compare import assert_same

CASES = {
    "dashboard_filter": (jobs.dashboard_filter, dashboard_sql.DASHBOARD_FILTER_SQL),
    "filter_options": (jobs.filter_options, dashboard_sql.FILTER_OPTIONS_SQL),
    "unique_videos": (jobs.unique_videos, dashboard_sql.UNIQUE_VIDEOS_SQL),
    "kpi_cards": (jobs.kpi_cards, dashboard_sql.KPI_CARDS_SQL),
    "category_counts": (jobs.category_counts, dashboard_sql.CATEGORY_COUNTS_SQL),
    "category_counts_all": (jobs.category_counts_all, dashboard_sql.CATEGORY_COUNTS_ALL_SQL),
    "country_counts": (jobs.country_counts, dashboard_sql.COUNTRY_COUNTS_SQL),
    "category_share": (jobs.category_share, dashboard_sql.CATEGORY_SHARE_SQL),
    "category_share_top8": (jobs.category_share_top8, dashboard_sql.CATEGORY_SHARE_TOP8_SQL),
    "top_channels": (jobs.top_channels, dashboard_sql.TOP_CHANNELS_SQL),
    "top_channels_all": (jobs.top_channels_all, dashboard_sql.TOP_CHANNELS_ALL_SQL),
    "trending_timeline": (jobs.trending_timeline, dashboard_sql.TRENDING_TIMELINE_SQL),
    "category_country_matrix": (jobs.category_country_matrix, dashboard_sql.CATEGORY_COUNTRY_MATRIX_SQL),
    "views_likes_grid": (jobs.views_likes_grid, dashboard_sql.VIEWS_LIKES_GRID_SQL),
    "views_histogram": (jobs.views_histogram, dashboard_sql.VIEWS_HISTOGRAM_SQL),
    "snapshot_scan": (jobs.snapshot_scan, dashboard_sql.SNAPSHOT_SCAN_SQL),
    "date_normalize": (jobs.date_normalize, dashboard_sql.DATE_NORMALIZE_SQL),
    "label_scan": (jobs.label_scan, labels_sql.LABEL_SCAN_SQL),
    "country_medians": (jobs.country_medians, labels_sql.COUNTRY_MEDIANS_SQL),
    "country_view_threshold": (jobs.country_view_threshold, labels_sql.COUNTRY_VIEW_THRESHOLD_SQL),
    "will_trend_label": (jobs.will_trend_label, labels_sql.WILL_TREND_LABEL_SQL),
    "rate_by_country": (jobs.rate_by_country, labels_sql.RATE_BY_COUNTRY_SQL),
    "label_writeback": (jobs.label_writeback, labels_sql.LABEL_WRITEBACK_SQL),
    "label_job": (jobs.label_job, labels_sql.LABEL_JOB_SQL),
    "first_appearance": (jobs.first_appearance, labels_sql.FIRST_APPEARANCE_SQL),
    "training_labels": (jobs.training_labels, labels_sql.TRAINING_LABELS_SQL),
    "rate_by_category": (jobs.rate_by_category, labels_sql.RATE_BY_CATEGORY_SQL),
    "class_balance": (jobs.class_balance, labels_sql.CLASS_BALANCE_SQL),
    "channel_ratios": (jobs.channel_ratios, features_sql.CHANNEL_RATIOS_SQL),
    "clip_values": (jobs.clip_values, features_sql.CLIP_VALUES_SQL),
    "clipped_ratios": (jobs.clipped_ratios, features_sql.CLIPPED_RATIOS_SQL),
    "log_features": (jobs.log_features, features_sql.LOG_FEATURES_SQL),
    "channel_buckets": (jobs.channel_buckets, features_sql.CHANNEL_BUCKETS_SQL),
    "numeric_clean": (jobs.numeric_clean, features_sql.NUMERIC_CLEAN_SQL),
    "title_signals": (jobs.title_signals, features_sql.TITLE_SIGNALS_SQL),
    "duration_seconds": (jobs.duration_seconds, ingest_sql.DURATION_SECONDS_SQL),
    "late_landing_counts": (jobs.late_landing_counts, ingest_sql.LATE_LANDING_COUNTS_SQL),
    "channel_lookup": (jobs.channel_lookup, ingest_sql.CHANNEL_LOOKUP_SQL),
    "channel_growth": (jobs.channel_growth, ingest_sql.CHANNEL_GROWTH_SQL),
    "trend_streaks": (jobs.trend_streaks, dashboard_sql.TREND_STREAKS_SQL),
    "cross_country_reach": (jobs.cross_country_reach, dashboard_sql.CROSS_COUNTRY_REACH_SQL),
    "category_rate_by_country": (jobs.category_rate_by_country, labels_sql.CATEGORY_RATE_BY_COUNTRY_SQL),
    "publish_to_trend_lag": (jobs.publish_to_trend_lag, dashboard_sql.PUBLISH_TO_TREND_LAG_SQL),
    "trend_decay": (jobs.trend_decay, trends_sql.TREND_DECAY_SQL),
    "country_overlap": (jobs.country_overlap, trends_sql.COUNTRY_OVERLAP_SQL),
    "channel_chart_share": (jobs.channel_chart_share, dashboard_sql.CHANNEL_CHART_SHARE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, base, duck, name):
    job, sql = CASES[name]
    assert_same(job(spark, base), duck.sql(sql).df())
