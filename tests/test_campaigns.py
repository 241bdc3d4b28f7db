"""Event and company searches on a small store whose expected rows are written out by hand."""

import pytest
from small_store import ANSWERS, SEARCHES, SITE, write_store

from postlake.operators import discovery as DS
from postlake.plans import campaigns, jobs
from postlake.session import written
from postlake.sources.tables import CAMPAIGNS, read_table

QUILL, GONE = f"{SITE}/posts/quill-activity-72-bb", f"{SITE}/posts/gone-activity-74-dd"
EXPO = 'site:social.example.com/posts "expo"'


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_store(spark, tmp_path_factory.mktemp("searches") / "tables", SEARCHES, ANSWERS)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_requests_in_order(spark, root):
    site, page = "site:social.example.com", '"social.example.com/company/quill-works"'
    assert [r[2] for r in rows(jobs.event_search_requests(spark, root))] == [
        EXPO, f'{site}/feed/update "expo"', f'{site}/company/quill-works "expo"', f'{site}/posts {page} "expo"',
        f'{site}/posts "expo" "Quill Works"', f'{site}/feed/update "expo" "Quill Works"']
    assert [r[2] for r in rows(jobs.company_search_requests(spark, root))] == [
        f"{site}/company/quill-works", f'{site}/company/quill-works "Quill Works"', f'{site}/posts "Quill Works"',
        f'{site}/feed/update "Quill Works"', f'{site}/company/quill-works "expo"', f'{site}/posts {page} "expo"',
        f'{site}/posts "expo" "Quill Works"', f'{site}/feed/update "expo" "Quill Works"']


def test_slugs_come_from_company_lookups(spark, root):
    assert rows(jobs.company_slug_discovery(spark, root)) == [(i, "Quill Works", 0, "quill-works") for i in (3, 4)]
    assert rows(jobs.company_slug_resolution(spark, root)) == [(i, 0, "quill-works", "discovered") for i in (3, 4)]


def test_latest_response_gives_the_candidates(spark, root):
    assert rows(jobs.top_hits_per_search(spark, root)) == [
        (3, EXPO, 1, QUILL), (3, EXPO, 2, "https://other.example/x"), (3, EXPO, 3, GONE),
        (4, 'site:social.example.com/posts "Quill Works"', 1, QUILL)]
    assert rows(jobs.candidate_pages(spark, root)) == [(3, GONE, 6, False), (3, QUILL, 4, True), (4, QUILL, 4, True)]


def test_outcomes_and_counts(spark, root):
    assert rows(jobs.page_outcomes(spark, root)) == [(3, GONE, "fetch_failed"), (3, QUILL, "kept"), (4, QUILL, "out_of_range")]
    assert rows(jobs.run_counts(spark, root)) == [(3, 6, 2, 1, 1), (4, 8, 1, 1, 0)]


def test_corpus_answers_requests(spark, root):
    post = f"{SITE}/posts/ann_expo-activity-71-aa"
    assert rows(jobs.corpus_search(spark, root)) == [(3, EXPO, 1, f"{post}?utm_source=share"), (3, EXPO, 2, post)]


@pytest.mark.parametrize("job", [jobs.candidate_pages, jobs.post_report, jobs.run_counts])
def test_page_bodies_are_read_once_and_stay_in_place(spark, root, monkeypatch, job):
    plans = []

    def planned(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return written(df)

    monkeypatch.setattr(DS, "written", planned)
    monkeypatch.setattr(campaigns, "written", planned)
    plans.append(job(spark, root)._jdf.queryExecution().executedPlan().toString())
    reads = [plan for plan in plans for line in plan.splitlines() if "raw_html" in line and "crawled_pages.parquet" in line]
    assert len(reads) == 1 and "BroadcastHashJoin" in reads[0] and "hashpartitioning" not in reads[0]


def test_search_responses_are_decoded_once(spark, root):
    links = DS.result_links(read_table(spark, root, "search_responses"))
    assert links._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_request_expansion_counts(spark):
    # Made-up campaigns: 2 events, 1 company, 1 slug in event mode; 2 companies, 1 event, 1 slug in company mode.
    made_up = [
        (1, DS.EVENT_MODE, "s.example", "e1\ne2", "Acme", None, True, "Acme", "acme-1", None, None, 8, None),
        (2, DS.COMPANY_MODE, "s.example", "e1", "Acme\nBeta", None, True, "Acme", "acme-1", None, None, 8, None),
    ]
    requested = spark.createDataFrame(made_up, CAMPAIGNS)
    slugs = spark.createDataFrame([(1, ["acme-1"]), (2, ["acme-1"])], "campaign_id long, slugs array<string>")
    assert DS.search_requests(requested, slugs, DS.EVENT_MODE).count() == 12
    assert DS.search_requests(requested, slugs, DS.COMPANY_MODE).count() == 13
