"""Jobs on a small store whose expected rows are written out by hand."""

import csv
import glob
import json
from datetime import date, datetime

import pytest
from small_store import SITE, write_store

from postlake.plans import jobs
from postlake.sources import sinks

ANN, QUILL = f"{SITE}/posts/ann_expo-activity-71-aa?utm_source=share", f"{SITE}/posts/quill-activity-72-bb"


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_store(spark, tmp_path_factory.mktemp("store") / "tables")


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_every_page_gives_a_post(spark, root):
    expected = [
        (1, "Old", "Spring expo opens", "Ann Lee", "2025-05-11T00:00:00", 1, 1),
        (2, "Great day �", "Spring expo  opens", "Ann Lee", "2025-05-11T10:00:00+05:30", 1234, 5),
        (3, "Feed <b>view</b>", None, None, None, 12, 3),
        (4, "Quill � news", "展会开幕", "Quill Works", "2025-01-02T00:00:00", None, None),
        (5, "Deep", None, None, None, None, None),
        (7, "Saved � page", None, None, None, None, None),
    ]
    columns = ("page_id", "title", "content", "author", "date_published", "likes", "comments")
    assert rows(jobs.parse_posts_standard(spark, root), *columns) == expected
    assert rows(jobs.parse_posts_extended(spark, root), *columns) == expected


def test_minimal_posts_come_from_whole_objects(spark, root):
    assert rows(jobs.parse_posts_minimal(spark, root), "page_id", "title", "content", "date_published", "likes", "comments") == [
        (1, "Old", "Spring expo opens", "2025-05-11", 1, 1),
        (2, "Great day �", "Spring expo  opens", "2025-05-11T10:00:00+05:30", None, None),
        *[(i, None, None, None, None, None) for i in (3, 4, 5, 7)],
    ]


def test_concatenated_objects_are_told_apart(spark, root):
    found = rows(jobs.jsonld_objects(spark, root).filter("page_id = 4"), "pos", "kind", "json")
    assert [(pos, kind, json.loads(text).get("@type")) for pos, kind, text in found] == [
        (0, "object", "SocialMediaPosting"), (1, "object", "WebSite")]


def test_parts_of_pages(spark, root):
    assert rows(jobs.page_meta_tags(spark, root), "page_id", "pos", "property", "content") == [
        (4, 0, "og:title", "Quill � news"), (5, 0, "og:title", "Deep")]
    assert rows(jobs.posting_selection(spark, root).filter("posting_pos IS NOT NULL"), "page_id", "posting_pos", "posting_type") == [
        (i, 0, "SocialMediaPosting") for i in (1, 2, 4)]
    assert rows(jobs.interaction_counts(spark, root).filter("likes IS NOT NULL"), "page_id", "likes", "comments") == [(1, 1, 1), (2, 1234, 5)]
    assert rows(jobs.text_counts(spark, root).filter("text_likes IS NOT NULL"), "page_id", "text_likes", "text_comments") == [(3, 12, 3)]


def test_invalid_bytes_go_and_real_marks_stay(spark, root):
    assert rows(jobs.html_file_scan(spark, root), "page_id", "html") == [(7, "<title>Saved � page</title>")]


def test_only_single_json_values_count(spark, root, out_dir):
    links = jobs.search_result_links(spark, root, out_dir)
    assert rows(links, "response_id", "rank", "url") == [(2, 1, "x"), (3, 1, ANN), (3, 2, QUILL)]
    quarantine = spark.read.parquet(glob.glob(f"{out_dir}/response_quarantine*")[0])
    assert rows(quarantine, "response_id", "reason") == [(0, "no_body"), (1, "undecodable")]
    assert rows(jobs.saved_record_import(spark, root, out_dir), "file_name", "url", "likes") == [("a.json", "u", 3)]
    assert rows(spark.read.parquet(glob.glob(f"{out_dir}/record_quarantine*")[0]), "file_name", "reason") == [("b.json", "undecodable")]


def test_post_filters_include_keyword_runs(spark, root):
    assert rows(jobs.company_posts(spark, root), "campaign_id", "url", "page_id") == [(1, ANN, 2), (2, QUILL, 4)]
    assert rows(jobs.date_window_posts(spark, root), "campaign_id", "url", "page_id") == [(1, ANN, 2), (2, QUILL, 4)]
    assert rows(jobs.company_engagement_comparison(spark, root), "campaign_id", "name", "total_posts", "total_likes", "avg_engagement") == [
        (1, "Ann", 1, 1234, 1239.0), (2, "Quill", 1, 0, 0.0)]
    assert rows(jobs.page_outcomes(spark, root), "campaign_id", "url", "outcome") == [
        (2, f"{SITE}/posts/gone-activity-74-dd", "fetch_failed"), (2, QUILL, "kept")]


def test_url_variants_are_one_post(spark, root):
    assert rows(jobs.post_dedup(spark, root), "activity_id", "page_id", "likes", "engagement") == [
        ("71", 2, 1234, 1239), ("72", 4, None, 0), ("73", 5, None, 0)]


def test_runs_build_on_each_other(spark, root, out_dir):
    urls = set()
    for job in (jobs.master_upsert, jobs.keyword_run, jobs.folder_ingest, jobs.campaign_run):
        job(spark, root, out_dir).collect()
        master = spark.read.parquet(sinks.current_version_path(spark, f"{out_dir}/master"))
        now = {r.url for r in master.select("url").collect()}
        assert urls <= now
        urls = now
    assert {f"{SITE}/posts/old", ANN, QUILL, f"{SITE}/feed/update/urn:sx:activity:71/"} <= urls
    with open(glob.glob(f"{out_dir}/campaign_run/reports/*/campaign_id=2/*.csv")[0], encoding="utf-8") as report:
        assert [(r["url"], r["author"], r["engagement"]) for r in csv.DictReader(report)] == [(QUILL, "Quill Works", "0")]
    sets = glob.glob(f"{out_dir}/keyword_run/run_records/*/*.txt")
    records = [json.loads(line) for path in sets for line in open(path, encoding="utf-8")]
    assert sorted((r["url"], r["likes"]) for r in records) == [(ANN, 1234), (QUILL, None)]


def test_older_fetch_never_replaces_a_newer_one(spark, out_dir):
    schema = spark.createDataFrame([], "storage_key string, page_id long, fetched_at timestamp, html string").schema
    for page, day in ((1, 5), (2, 3), (3, 5)):
        batch = spark.createDataFrame([("k", page, datetime(2025, 1, day), f"p{page}"), (f"only{page}", page, datetime(2025, 1, day), "")], schema)
        path = sinks.write_keyed(batch, f"{out_dir}/keyed", "storage_key", schema)
    assert rows(spark.read.parquet(path), "storage_key", "page_id") == [("k", 3), ("only1", 1), ("only2", 2), ("only3", 3)]


def test_dates_with_a_line_break_pass_unchanged(spark):
    from postlake.functions.dates import normalize_date

    df = spark.createDataFrame([("2025-05-11\n",), ("2025-05-11",)], "d string")
    assert [r[0] for r in df.selectExpr(normalize_date("d")).collect()] == ["2025-05-11\n", "2025-05-11T00:00:00"]


def test_engagement_of_posts(spark, root):
    assert rows(jobs.monthly_engagement(spark, root), "month", "posts", "likes", "comments", "engagement") == [
        (None, 2, 12, 3, 15), (date(2025, 1, 1), 1, 0, 0, 0), (date(2025, 5, 1), 2, 1235, 6, 1241)]
    assert rows(jobs.author_engagement(spark, root), "author", "posts", "likes", "comments", "engagement", "avg_engagement") == [
        ("", 2, 12, 3, 15, 7.5), ("ann lee", 2, 1235, 6, 1241, 620.5), ("quill works", 1, 0, 0, 0, 0.0)]
    assert rows(jobs.counter_values(spark, root), "page_id", "pos", "value") == [(1, 0, 1), (1, 1, 1), (2, 0, 1234), (2, 1, 5)]


def test_archives_and_variants(spark, root, out_dir):
    assert rows(jobs.record_archive(spark, root, out_dir), "page_id") == [(i,) for i in (1, 2, 3, 4, 5)]
    assert rows(jobs.post_url_variants(spark, root), "activity_id", "variants", "fetches", "latest_page_id") == [
        ("71", 3, 3, 2), ("72", 1, 1, 4), ("73", 1, 1, 5), ("74", 1, 1, 6)]
