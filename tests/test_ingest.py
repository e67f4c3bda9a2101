"""Ingest: flattening edge rows, idempotent append, merge, CSV exports, quarantine."""

from __future__ import annotations

import csv
import datetime as dt
import io

import pandas as pd
from pyspark.sql import functions as F

from chartlake import jobs
from chartlake.schema import SNAPSHOT_COLUMNS
from chartlake.sources.csv_exports import csv_union_scan
from chartlake.sources.tables import read_snapshots, table_path

T0 = dt.datetime(2025, 12, 1, 6, 0, tzinfo=dt.timezone.utc)
D0 = dt.date(2025, 12, 1)


# Landed items below are made up for the tests (ids, titles, counts, URLs).
def _video(landing_id, vid, country="US", stats=("10", "2", "1"), content=("PT1M", "2d", "hd", None),
           tags=None, channel="UC1", landed=T0, published="2025-11-30T10:00:00Z"):
    snippet = (channel, published, "ch", "title", "desc", "24", tags, (("https://t",),))
    st = None if stats is None else tuple(stats)
    cd = None if content is None else tuple(content)
    return (landing_id, country, D0, landed, vid, snippet, cd, st)


def _channel(landing_id, cid="UC1", country="US", landed=T0, stats=("100", "50", "5", None)):
    snippet = ("chan", "about", "@chan", "2020-01-01T00:00:00Z", "US", ("chan-l", "about-l"))
    return (landing_id, country, D0, landed, cid, snippet, None if stats is None else tuple(stats))


def test_payload_ingest_adds_only_new_keys(spark, base, duck):
    got = jobs.payload_ingest(spark, base)
    hist = duck.sql("SELECT count(*) FROM trending_snapshots").fetchall()[0][0]
    new_keys = duck.sql("""
        SELECT count(*) FROM (SELECT DISTINCT id, upper(trim(request_country)) c, run_date FROM video_payloads) l
        WHERE NOT EXISTS (SELECT 1 FROM trending_snapshots s WHERE s.video_id = l.id
                          AND s.video_trending_country = l.c AND s.video_trending_date = l.run_date)
    """).fetchall()[0][0]
    assert got.count() == hist + new_keys
    assert got.columns == SNAPSHOT_COLUMNS


def test_upsert_one_row_per_key_latest_landing_wins(spark, base, duck):
    got = jobs.snapshot_upsert(spark, base)
    keys = ["video_id", "video_trending_country", "video_trending_date"]
    assert got.count() == got.select(*keys).distinct().count()
    want_keys = duck.sql("""
        SELECT count(*) FROM (SELECT video_id, video_trending_country, video_trending_date FROM trending_snapshots
        UNION SELECT id, upper(trim(request_country)), run_date FROM video_payloads)
    """).fetchall()[0][0]
    assert got.count() == want_keys
    latest = duck.sql("""
        SELECT id, upper(trim(request_country)) AS c, run_date,
               COALESCE(TRY_CAST(statistics.viewCount AS BIGINT), 0) AS views FROM (
          SELECT *, row_number() OVER (PARTITION BY id, upper(trim(request_country)), run_date
                                       ORDER BY landed_at DESC, landing_id DESC) rn FROM video_payloads) WHERE rn = 1
    """).df()
    merged = got.select(*keys, "video_view_count").toPandas()
    merged["video_trending_date"] = pd.to_datetime(merged["video_trending_date"])
    latest["run_date"] = pd.to_datetime(latest["run_date"])
    m = latest.merge(merged, left_on=["id", "c", "run_date"],
                     right_on=keys, how="left")
    assert (m["views"] == m["video_view_count"]).all()


def _csv_text(header, records):
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\n")
    w.writerow(header)
    for r in records:
        w.writerow(r)
    return buf.getvalue()


def test_csv_exports_round_trip(spark):
    header = list(SNAPSHOT_COLUMNS)
    base_rec = {c: "" for c in header}
    base_rec.update(video_id="vid", video_published_at="2025-03-04 12:30:00+00:00",
                    video_trending_date="2025-03-05", channel_id="UC1", video_view_count="123.0",
                    video_licensed_content="True", video_trending_country="IN")
    # Made-up records: quotes, an embedded newline and comma, an NA token, edge spaces.
    r1 = dict(base_rec, video_title='He said "hi", then left', video_description="line1\nline2")
    r2 = dict(base_rec, video_id="vid2", video_title="NA", channel_title="  padded  ", video_like_count="7")
    body = _csv_text(header, [[r1[c] for c in header], [r2[c] for c in header]])
    exports = spark.createDataFrame([("India_trending.csv", 0, body), ("India_trending.csv", 0, body)],
                                    "file_name string, shard bigint, body string")
    got = csv_union_scan(exports).orderBy("record_no").collect()
    assert [r.record_no for r in got] == [1, 2]
    assert got[0].video_title == 'He said "hi", then left' and got[0].video_description == "line1\nline2"
    assert got[0].video_view_count == 123 and got[0].video_licensed_content is True
    assert got[0].video_published_at == dt.datetime(2025, 3, 4, 12, 30)
    assert got[0].video_trending_date == dt.date(2025, 3, 5)
    assert got[1].video_title is None and got[1].channel_title == "  padded  "
    assert got[1].video_like_count == 7 and got[1].channel_description is None


def test_csv_exports_table_reads_every_record(spark, base, duck):
    got = jobs.csv_union_scan(spark, base)
    bodies = duck.sql("SELECT body FROM csv_exports").df()["body"]
    expected = sum(len(list(csv.reader(io.StringIO(b, newline="")))) - 1 for b in bodies)
    assert got.count() == expected
    assert got.where(F.col("video_id").isNull()).count() == 0
    assert pd.Series([r.shard for r in got.select("shard").distinct().collect()]).is_unique


def test_csv_files_read_like_shards(spark, base, duck, tmp_path):
    from chartlake.sources.csv_exports import read_csv_files
    bodies = duck.sql("SELECT shard, body FROM csv_exports ORDER BY shard").fetchall()
    for shard, body in bodies:
        (tmp_path / f"export-{shard}.csv").write_text(body, encoding="utf-8")
    files = read_csv_files(spark, str(tmp_path)).drop("source_file")
    shards = jobs.csv_union_scan(spark, base).drop("file_name", "shard", "record_no")
    assert files.count() == shards.count()
    assert files.exceptAll(shards).count() == 0 and shards.exceptAll(files).count() == 0


def test_union_country_tables_tags_and_aligns(spark, base, tmp_path):
    from chartlake.sources.tables import union_country_tables
    snaps = read_snapshots(spark, base)
    paths = {}
    for code in ["IN", "US"]:
        part = snaps.where(F.col("video_trending_country") == code).drop("video_trending_country")
        if code == "US":
            part = part.drop("channel_custom_url")
        paths[code] = str(tmp_path / code)
        part.write.parquet(paths[code])
    got = union_country_tables(spark, paths)
    assert got.columns == SNAPSHOT_COLUMNS
    want = snaps.where(F.col("video_trending_country").isin("IN", "US")).count()
    assert got.count() == want
    assert got.where("video_trending_country = 'US' AND channel_custom_url IS NOT NULL").count() == 0
    assert got.where("video_trending_country = 'IN'").count() == snaps.where("video_trending_country = 'IN'").count()


def test_quarantine_job_ingests_the_other_items(spark, base, duck, tmp_path):
    table = str(tmp_path / "accepted")
    rejected = {r.landing_id for r in jobs.payload_quarantine(spark, base, table).collect()}
    landed = duck.sql("SELECT landing_id, id, upper(trim(request_country)), run_date FROM video_payloads").fetchall()
    want = {tuple(key) for landing_id, *key in landed if landing_id not in rejected}
    rows = spark.read.parquet(table).select("video_id", "video_trending_country", "video_trending_date").collect()
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want


def test_country_tables_keep_their_values(spark, tmp_path):
    from chartlake.sources.tables import import_country_tables

    # Made-up rows: a line break, an empty text and a column that one table lacks.
    spark.createDataFrame([("v1", "a\nb", ""), ("v1", "a\nb", "")], "video_id string, video_title string, video_tags string").write.parquet(str(tmp_path / "IN"))
    spark.createDataFrame([(" x ", "v2")], "video_title string, video_id string").write.parquet(str(tmp_path / "US"))
    got = import_country_tables(spark, {"US": str(tmp_path / "US"), "IN": str(tmp_path / "IN")}, str(tmp_path / "all"))
    assert got.columns == [*SNAPSHOT_COLUMNS, "country"]
    rows = sorted((r.country, r.video_id, r.video_title, r.video_tags) for r in got.collect())
    assert rows == [("IN", "v1", "a\nb", ""), ("IN", "v1", "a\nb", ""), ("US", "v2", " x ", None)]
