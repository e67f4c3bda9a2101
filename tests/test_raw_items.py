"""Raw JSON lines, whole, broken and with fields that no schema declares.  The lines
are made up for the tests."""

from __future__ import annotations

import json

from chartlake.plans.raw_items import ingest_raw_lines
from chartlake.schema import CHANNEL_ITEM_SCHEMA
from chartlake.sources.tables import read_stored_snapshots

ITEM = {"landing_id": 1, "request_country": "in", "run_date": "2025-12-01", "landed_at": "2025-12-01T05:00:00.123456Z", "id": "v1",
        "snippet": {"channelId": "c", "publishedAt": "2025-11-30T00:00:00Z", "title": "t", "tags": ["a", "b"]}, "statistics": {"viewCount": "12"}}


def test_lines_are_kept(spark, tmp_path):
    new = {**ITEM, "landing_id": 2, "id": "v2", "live": {"now": {"viewers": 7}, "seen": [{"x": 1}], "none": {}}, "snippet": {**ITEM["snippet"], "mood": "x"}, "statistics": "off"}
    lines = [json.dumps(ITEM), json.dumps(new), '{"landing_id":3', "[1]", "", None, json.dumps(ITEM) + " }", '{"id": "v3", "id": "v4"}', "{}"]
    paths = [str(tmp_path / name) for name in ("items", "broken", "table")]
    frame = spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string")
    rows = {r.line_no: tuple(r)[1:] for r in ingest_raw_lines(spark, frame, spark.createDataFrame([], CHANNEL_ITEM_SCHEMA), *paths, extra="live.now.viewers").collect()}
    assert rows == {0: (False, None, "v1", [], None), 1: (False, None, "v2", ["live.none", "live.now.viewers", "live.seen", "snippet.mood"], "7"),
                    8: (False, None, None, [], None), **{i: (True, lines[i], None, None, None) for i in range(2, 8)}}
    assert {r.line_no: r.line for r in spark.read.parquet(paths[1]).collect()} == {i: lines[i] for i in range(2, 8)}
    stored = spark.read.parquet(paths[0]).selectExpr("line_no", "to_json(item) AS item").collect()
    assert {r.line_no: json.loads(r.item) for r in stored}[1] == new
    table = {r.video_id: r for r in read_stored_snapshots(spark, paths[2]).collect()}
    assert table["v1"].video_view_count == 12 and table["v1"].video_tags == "a,b" and table["v1"].video_trending_country == "IN" and "v2" in table
