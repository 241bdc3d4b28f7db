"""The record store, the master rebuilt from it, runs in a row and their JSON, on rows written out by hand."""

import glob
import json
from datetime import datetime

import pytest
from small_store import PAGES, SITE, write_store
from postlake.plans import jobs

# Made-up record files: one as old as page 4, one newer than page 1, one for a URL that no page has, and a broken one.
KEY = "social.example.com_posts_"
FILES = [
    (f"{KEY}quill-activity-72-bb.json", datetime(2025, 6, 1), '{"url": "older", "likes": 1}'),
    (f"{KEY}ann_expo-activity-71-aa.json", datetime(2025, 6, 2), '{"title": "Saved later", "raw_jsonld": [{"a": 1.0}, "x"], "images": ["i"]}'),
    ("lone.json.json", datetime(2025, 1, 1), json.dumps({"url": f"{SITE}/feed/update/urn:sx:activity:71/", "likes": 7})),
    ("broken.json", datetime(2025, 1, 1), '{"url": '),
]
ANN, QUILL = f"{SITE}/posts/ann_expo-activity-71-aa?utm_source=share", f"{SITE}/posts/quill-activity-72-bb"
FEED = f"{SITE}/feed/update/urn:sx:activity:71/"


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_store(spark, tmp_path_factory.mktemp("records") / "tables", record_files=FILES)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_master_comes_back_from_records(spark, root, tmp_path):
    master = jobs.master_rebuild(spark, root, str(tmp_path))
    expected = [
        (None, "Saved later", None, '["i"]', None), (None, "Saved � page", None, "[]", "Saved.HTML"),
        (f"{SITE}/posts/deep-activity-73-cc", "Deep", None, "[]", None), (FEED, "Feed <b>view</b>", 12, "[]", None),
        (ANN, "Great day �", 1234, "[]", None), (QUILL, "Quill � news", None, "[]", None),
    ]
    columns = ("url", "title", "likes", "images", "source_file")
    assert rows(master, *columns) == sorted(expected, key=str)
    assert rows(jobs.master_rebuild(spark, root, str(tmp_path)), *columns) == sorted(expected, key=str)


def test_rows_remember_the_run_that_wrote_them(spark, root, tmp_path):
    found = jobs.successive_runs(spark, root, str(tmp_path))
    assert rows(found, "url", "title", "likes", "last_run") == sorted([
        (f"{SITE}/posts/old", "Old title", 1, "stored"), (None, "Saved � page", None, "folder"),
        (ANN, "Great day �", 1234, "keyword"), (QUILL, "Quill � news", 0, "dashboard")], key=str)
    assert len(glob.glob(f"{tmp_path}/master/version=*")) == 3


def test_exported_records_nest_their_jsonld(spark, root, tmp_path):
    found = {r.page_id: r for r in jobs.run_json_export(spark, root, str(tmp_path)).collect()}
    assert sorted(found) == [p[0] for p in PAGES if p[3] != 404]
    record = json.loads(found[4].record)
    assert sorted(record) == sorted(["url", "title", "description", "content", "likes", "comments", "author", "date_published",
                                     "images", "shared_url", "raw_jsonld", "source_file"])
    assert record["likes"] is None and record["url"] == QUILL and [o["@type"] for o in record["raw_jsonld"]] == ["SocialMediaPosting", "WebSite"]
    assert "展会开幕" in found[4].record and (found[4].n_jsonld, found[4].n_objects) == (2, 2)
    assert json.loads(found[2].record)["comments"] == 5 and json.loads(found[3].record)["raw_jsonld"] == []
    lines = [json.loads(line) for path in glob.glob(f"{tmp_path}/run_records/*/*.txt") for line in open(path, encoding="utf-8")]
    assert len(lines) == len(found)


def test_worklist_names_what_was_tried(spark, root, tmp_path):
    gone = f"{SITE}/posts/gone-activity-74-dd"
    assert rows(jobs.fetch_worklist(spark, root), "*") == [(gone, 1, 1, 404, datetime(2025, 6, 1))]
    pages = [*PAGES, (8, gone, None, 200, 2, "<p>usable once"), (9, gone, None, 200, 3, "")]
    wanted = f"{gone}\n{gone} \nhttps://never.example/tried\n{QUILL}"
    campaigns = [(i, "Specific post URLs", None, None, wanted, False, None, None, None) for i in (1, 2)]
    other = write_store(spark, tmp_path / "tables", campaigns, stored_pages=pages)
    assert rows(jobs.fetch_worklist(spark, other), "*") == [
        ("https://never.example/tried", 2, 0, None, None), (gone, 2, 3, 200, datetime(2025, 6, 3))]
