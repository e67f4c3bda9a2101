"""Physical-plan guards for the properties that matter on large histories."""

from __future__ import annotations

import re

from chartlake import jobs


def _executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_labels_broadcast_the_stored_thresholds(spark, base):
    plan = _executed_plan(jobs.will_trend_label(spark, base))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def _scanned_columns(df) -> set[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    lists = re.findall(r"FileScan parquet [^\[]*\[([^\]]*)\]", plan)
    assert lists
    return {c.strip().split("#")[0] for cols in lists for c in cols.split(",")}


def test_narrow_jobs_prune_the_scan(spark, base):
    assert _scanned_columns(jobs.top_channels_all(spark, base)) == {"channel_title"}
    assert _scanned_columns(jobs.label_scan(spark, base)) == {
        "video_id", "video_trending_country", "video_view_count", "video_like_count", "video_comment_count"}


def test_unique_video_figures_read_few_columns(spark, base):
    key_and_counts = {"video_id", "video_trending_country", "video_trending_date",
                      "video_view_count", "video_like_count", "video_comment_count"}
    assert _scanned_columns(jobs.kpi_cards(spark, base)) == {*key_and_counts, "channel_title"}
    assert _scanned_columns(jobs.training_labels(spark, base)) <= {*key_and_counts, "view_threshold", "like_threshold", "comment_threshold", "country"}


def test_country_filter_reaches_the_scan(spark, base):
    plan = jobs.trending_timeline(spark, base, "IN")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(video_trending_country,IN)" in plan
