"""Jobs over a folder of stored tables: each takes (spark, root) and returns a DataFrame.

``root`` holds ``crawled_pages``, ``search_responses``, ``campaigns``,
``master_posts`` and ``record_files`` as Parquet.  Jobs that must leave side
outputs (archives, exports, new master versions, quarantines) write them under
a fresh folder below the session's ``spark.checkpoint.dir`` (``out`` overrides
it) and return their result read back from what they wrote, so the returned
DataFrame has a short lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions import dates as D
from postlake.functions import text as TX
from postlake.operators import discovery as DS
from postlake.operators import extract as X
from postlake.operators import filters as FL
from postlake.operators import master as MS
from postlake.operators import metrics as M
from postlake.operators import records as RC
from postlake.operators import sequence as SQ
from postlake.operators.search import search_corpus
from postlake.operators.sequence import latest_rows
from postlake.plans.campaigns import CampaignPlan
from postlake.plans.runs import (
    RECORD_FIELDS,
    ingest_folder,
    rebuild_master,
    run_all,
    run_campaigns,
    run_keywords,
    update_master,
    update_record_store,
)
from postlake.session import work_dir, written
from postlake.sources import sinks as SK
from postlake.sources import tables as T
from postlake.streaming.ingest import ingest_page_stream, parse_page_stream

SITE = "social.example.com"


def _out(spark: SparkSession, out: str | None) -> str:
    return out.rstrip("/") if out else work_dir(spark)


def _plan(spark: SparkSession, root: str) -> CampaignPlan:
    return CampaignPlan(T.campaigns(spark, root), T.search_responses(spark, root), T.crawled_pages(spark, root))


def _posts(spark: SparkSession, root: str, profile: str = "standard", count_reposts: bool = False) -> DataFrame:
    return X.parse_posts(X.usable(T.crawled_pages(spark, root)), profile=profile, count_reposts=count_reposts)


def _latest_per_url(posts: DataFrame) -> DataFrame:
    """One post per non-NULL url: the fetch with the greatest (fetched_at, page_id)."""
    keyed = posts.filter(F.col("url").isNotNull())
    cols = [c for c in keyed.columns if c != "url"]
    return keyed.groupBy("url").agg(
        F.max_by(F.struct(*cols), F.struct("fetched_at", "page_id")).alias("p")
    ).select("url", "p.*")


# -- parsing ------------------------------------------------------------------------

def jsonld_objects(spark: SparkSession, root: str) -> DataFrame:
    """Every JSON-LD value of each usable page: page_id, pos, kind, json."""
    return X.jsonld_table(X.scan(X.usable(T.crawled_pages(spark, root)), keep=("page_id",)))


def posting_selection(spark: SparkSession, root: str) -> DataFrame:
    """The posting of each usable page: page_id, posting_pos, posting_type."""
    docs = X.with_posting(X.scan(X.usable(T.crawled_pages(spark, root)), keep=("page_id",)))
    return docs.select("page_id", F.col("posting_pos").cast("int"), "posting_type")


def post_text_fields(spark: SparkSession, root: str) -> DataFrame:
    """Content, title and description of each usable page's post (posting first, then meta tags and the page title)."""
    return _posts(spark, root).select("page_id", "content", "title", "description")


def post_authors(spark: SparkSession, root: str) -> DataFrame:
    """Author of each usable page's post, from the posting's author, creator or publisher of any shape."""
    return _posts(spark, root).select("page_id", "author")


def publish_dates(spark: SparkSession, root: str) -> DataFrame:
    """Raw publish date of each usable page's posting and its rewritten ISO form (unchanged when it does not parse)."""
    return _posts(spark, root).select("page_id", "raw_date", "date_published")


def shared_content_urls(spark: SparkSession, root: str) -> DataFrame:
    """URL of the content a post shares, for pages whose posting has a shared object with a URL."""
    return _posts(spark, root).filter(F.col("shared_url").isNotNull()).select("page_id", "shared_url")


def post_images(spark: SparkSession, root: str) -> DataFrame:
    """Ordered, distinct image URLs of each usable page's post."""
    return _posts(spark, root).select("page_id", "images")


def interaction_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts from the posting's own counters only (no page-text fallback)."""
    return _posts(spark, root).select(
        "page_id", F.col("counter_likes").alias("likes"), F.col("counter_comments").alias("comments")
    )


def repost_counts(spark: SparkSession, root: str) -> DataFrame:
    """Repost count of each usable page from the posting's share counters."""
    return _posts(spark, root).select("page_id", F.col("counter_reposts").alias("reposts"))


def counter_values(spark: SparkSession, root: str) -> DataFrame:
    """Every object counter of each posting with its raw value and parsed integer."""
    return _posts(spark, root).select("page_id", F.explode("counters").alias("c")).select(
        "page_id", F.col("c.pos").cast("int").alias("pos"), F.col("c.type").alias("interaction_type"),
        F.col("c.raw").alias("raw"), F.col("c.value").cast("bigint").alias("value"),
    )


def meta_fallback_fields(spark: SparkSession, root: str) -> DataFrame:
    """Head fallbacks of each usable page: og title, description, url and image, canonical link, page title."""
    docs = X.scan(X.usable(T.crawled_pages(spark, root)), keep=("page_id",))
    return docs.select("page_id", *[F.expr(e).alias(k) for k, e in X.head_fields().items()])


def page_meta_tags(spark: SparkSession, root: str) -> DataFrame:
    """Every meta tag of each usable page with its property, name and content, in document order."""
    docs = X.scan(X.usable(T.crawled_pages(spark, root)), keep=("page_id",))
    return docs.select("page_id", F.posexplode("doc.metas").alias("pos", "m")).select(
        "page_id", F.col("pos").cast("int"), "m.property", "m.name", "m.content"
    )


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """Visible text of each usable page: text nodes outside scripts, styles, templates and comments, joined by spaces."""
    docs = X.scan(X.usable(T.crawled_pages(spark, root)), keep=("page_id",))
    return docs.select("page_id", F.col("doc.text").alias("text"))


def text_counts(spark: SparkSession, root: str) -> DataFrame:
    """Like and comment counts read from each usable page's visible text."""
    return _posts(spark, root).select("page_id", "text_likes", "text_comments")


def parse_posts_standard(spark: SparkSession, root: str, count_reposts: bool = False) -> DataFrame:
    """One typed post record per usable page under the standard rules."""
    return _posts(spark, root, count_reposts=count_reposts).select(*X.POST_COLUMNS)


def parse_posts_extended(spark: SparkSession, root: str) -> DataFrame:
    """One typed post record per usable page under the folder run's extended rules."""
    return _posts(spark, root, profile="extended").select(*X.POST_COLUMNS)


def parse_posts_minimal(spark: SparkSession, root: str) -> DataFrame:
    """One post per usable page under the dashboard's minimal fallback rules."""
    return _posts(spark, root, profile="minimal").select(
        "page_id", "url", "title", "content", "date_published", "likes", "comments", "reposts"
    )


def utc_publish_times(spark: SparkSession, root: str) -> DataFrame:
    """Publish time of each usable page's post in UTC, NULL when the date does not parse."""
    return _posts(spark, root).select("page_id", F.expr(D.utc_time("date_published")).alias("published_utc"))


def post_engagement(spark: SparkSession, root: str, count_reposts: bool = False) -> DataFrame:
    """Zero-filled likes, comments and reposts of each usable page's post, and their sum."""
    return M.with_engagement(_posts(spark, root, count_reposts=count_reposts), count_reposts).select(
        "page_id", "likes", "comments", "reposts", "engagement"
    )


def parse_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Pages that cannot yield a post, with the first reason; written as a table."""
    pages = T.crawled_pages(spark, root)
    unusable = pages.select(
        "page_id",
        F.when(F.col("raw_html").isNull() | (F.length("raw_html") == 0), F.lit("no_body"))
        .when(F.col("status").isNotNull() & (F.col("status") != 200), F.lit("http_error")).alias("reason"),
    ).filter(F.col("reason").isNotNull())
    parsed = X.parse_posts(X.usable(pages), keep=("page_id",)).select(
        "page_id",
        F.when(F.col("bad_jsonld"), F.lit("bad_jsonld")).when(F.col("posting_pos").isNull(), F.lit("no_posting"))
        .alias("reason"),
    ).filter(F.col("reason").isNotNull())
    path = SK.write_table(unusable.unionByName(parsed), f"{_out(spark, out)}/parse_quarantine")
    return spark.read.parquet(path)


# -- engagement -----------------------------------------------------------------------

def engagement_totals(spark: SparkSession, root: str) -> DataFrame:
    """Post count and totals of zero-filled likes, comments and reposts over all usable pages."""
    return M.engagement_totals(M.with_engagement(_posts(spark, root)))


def engagement_averages(spark: SparkSession, root: str) -> DataFrame:
    """Rounded mean likes, comments and engagement per usable page."""
    return M.engagement_averages(M.with_engagement(_posts(spark, root)))


def company_window_kpis(spark: SparkSession, root: str, names=("Quillmark Analytics",),
                        slugs=("quillmark-analytics",), start: str = "2025-03-01", end: str = "2025-08-31") -> DataFrame:
    """KPIs of one company's posts in a date window; every fetch counts."""
    posts = M.with_engagement(X.filled_url(_posts(spark, root)))
    kept = FL.filter_date_range(FL.filter_by_company(posts, list(names), list(slugs)), start, end)
    return M.kpis(kept).select(*M.TOTALS, *M.AVERAGES)


def monthly_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Engagement of distinct posts (latest fetch per url) by UTC month of publication."""
    posts = X.filled_url(_posts(spark, root)).select("url", "page_id", "fetched_at", "date_published", "likes", "comments")
    latest = M.with_engagement(_latest_per_url(posts))
    month = F.trunc(F.expr(D.utc_time("date_published")).cast("date"), "month")
    return latest.withColumn("month", month).groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("posts"),
        F.sum("likes").cast("bigint").alias("likes"),
        F.sum("comments").cast("bigint").alias("comments"),
        F.sum("engagement").cast("bigint").alias("engagement"),
    )


def author_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Engagement of distinct posts (latest fetch per url) per normalized author, for ranking accounts.

    Columns: author (normalized; '' when unknown), posts, likes, comments, engagement (zero-filled sums)
    and avg_engagement (rounded to one decimal, ties to even).
    """
    posts = X.filled_url(_posts(spark, root)).select("url", "page_id", "fetched_at", "author", "likes", "comments")
    latest = M.with_engagement(_latest_per_url(posts))
    return latest.groupBy(TX.normalize(F.col("author")).alias("author")).agg(
        F.count(F.lit(1)).cast("bigint").alias("posts"),
        F.sum("likes").cast("bigint").alias("likes"),
        F.sum("comments").cast("bigint").alias("comments"),
        F.sum("engagement").cast("bigint").alias("engagement"),
        M.rounded_mean("engagement").alias("avg_engagement"),
    )


def _by_activity(posts: DataFrame) -> DataFrame:
    """Posts with the activity_id of their URL: the digits after its last 'activity-', 'activity:' or 'activity/', before any '?' or '#'."""
    path = F.regexp_extract("url", r"^[^?#]*", 0)
    return posts.withColumn("activity_id", F.regexp_extract(path, r"(?s)^.*activity[-:/]([0-9]+)", 1)).filter("activity_id <> ''")


def post_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One record per post, however many URLs lead to it, so its engagement counts once.

    A post is known by the activity id of its URL.  The latest usable fetch gives
    the whole record.  Posts without an activity id are left out.
    """
    posts = M.with_engagement(X.filled_url(_posts(spark, root)).withColumns({f"raw_{c}": F.col(c) for c in ("likes", "comments")}))
    fields = ("page_id", "fetched_at", "url", "title", "author", "content", F.col("raw_likes").alias("likes"),
              F.col("raw_comments").alias("comments"), "date_published", "engagement")
    keyed = _by_activity(posts).select("activity_id", *fields)
    latest = F.max_by(F.struct(*keyed.columns[1:]), F.struct("fetched_at", "page_id")).alias("post")
    return keyed.groupBy("activity_id").agg(latest).select("activity_id", "post.*")


def _comments(spark: SparkSession, root: str) -> DataFrame:
    """The comments under each post with the post's author, from the latest usable fetch of the post."""
    parsed = X.parse_posts(X.usable(T.crawled_pages(spark, root)), comments_too=True)
    posts = written(_by_activity(X.filled_url(parsed)).select("activity_id", "page_id", "fetched_at", "author", "comment_list"))
    latest = latest_rows(posts, "activity_id", ("fetched_at", "page_id"))
    return latest.select("activity_id", "page_id", "author", F.explode("comment_list").alias("c")).select(
        "activity_id", F.col("c.pos").cast("int").alias("pos"), "page_id", "author", "c.commenter", "c.text", "c.date_published", "c.likes")


def post_comments(spark: SparkSession, root: str) -> DataFrame:
    """The comments under each post, in the order of its page; see ``extract.comments_under``."""
    return _comments(spark, root).drop("author")


def commenter_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per commenter: comments, distinct posts and distinct accounts commented on, and likes of the comments.

    People are told apart by normalized name alone.  Distinct counts are
    aggregated by name and post first, so a busy commenter is no burden to a single task.
    """
    comments = _comments(spark, root).withColumns({"commenter": TX.normalize(F.col("commenter")), "account": TX.normalize(F.col("author"))})
    return comments.filter("commenter <> ''").groupBy("commenter").agg(
        F.count(F.lit(1)).alias("comments"), F.count_distinct("activity_id").alias("posts"),
        F.count_distinct(F.nullif(F.col("account"), F.lit(""))).alias("accounts"), F.sum("likes").alias("likes"),
    )


def hashtag_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Posts, likes, comments and engagement per hashtag; each post counts once for each different tag in its content."""
    posts = post_dedup(spark, root).select(F.explode(TX.hashtags(F.col("content"))).alias("hashtag"), "likes", "comments", "engagement")
    total = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("likes", "comments", "engagement")]
    return posts.groupBy("hashtag").agg(F.count(F.lit(1)).alias("posts"), *total)


def post_url_variants(spark: SparkSession, root: str) -> DataFrame:
    """Fetches of one post under different URLs, grouped by the post's activity id.

    The activity id is the run of digits after 'activity-' or 'activity:' in the fetched URL (so the
    canonical URL, tracking variants, feed URNs and http/https forms of one post meet).  Columns:
    activity_id, variants (distinct fetched URLs), fetches, latest_page_id (greatest (fetched_at,
    page_id)).  Fetches without an activity id are left out.  Both aggregates combine on the map
    side, so a post fetched very often does not gather in one task.
    """
    pages = T.crawled_pages(spark, root).select("page_id", "fetched_url", "fetched_at")
    keyed = pages.withColumn("activity_id", F.regexp_extract("fetched_url", r"activity[-:]([0-9]+)", 1)).filter(
        F.col("activity_id") != ""
    )
    return keyed.groupBy("activity_id").agg(
        F.count_distinct("fetched_url").cast("bigint").alias("variants"),
        F.count(F.lit(1)).cast("bigint").alias("fetches"),
        F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("latest_page_id"),
    )


def engagement_history(spark: SparkSession, root: str) -> DataFrame:
    """Each fetch of each url in fetch order, with its number and the change since the previous fetch."""
    posts = X.filled_url(_posts(spark, root)).filter(F.col("url").isNotNull()).select(
        "url", "page_id", "fetched_at", "likes", "comments"
    )
    seq = SQ.sequence_within_key(posts, key="url", order=("fetched_at", "page_id"), carry=("likes", "comments"))
    return seq.select(
        "url", "page_id", "fetched_at", "likes", "comments", F.col("seq_no").cast("int").alias("fetch_no"),
        (F.col("likes") - F.col("prev_likes")).cast("bigint").alias("likes_delta"),
        (F.col("comments") - F.col("prev_comments")).cast("bigint").alias("comments_delta"),
    )


# -- search and campaigns ----------------------------------------------------------------

def campaign_terms(spark: SparkSession, root: str) -> DataFrame:
    """Each campaign's term lists split into one row per trimmed, non-blank term, in input order."""
    return DS.campaign_terms(T.campaigns(spark, root))


def search_result_links(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ranked result links of every stored response; undecodable or error bodies are quarantined."""
    responses = T.search_responses(spark, root)
    SK.write_table(DS.response_quarantine(responses), f"{_out(spark, out)}/response_quarantine")
    return DS.result_links(responses)


def site_urls(spark: SparkSession, root: str, site: str = SITE) -> DataFrame:
    """Search result links that mention the site anywhere in the URL."""
    return DS.filter_site_urls(DS.result_links(T.search_responses(spark, root)), site).select("response_id", "rank", "url")


def post_urls(spark: SparkSession, root: str, site: str = SITE) -> DataFrame:
    """Search result links that look like post URLs of the site."""
    return DS.filter_post_urls(DS.result_links(T.search_responses(spark, root)), site).select("response_id", "rank", "url")


def company_slug_from_url(spark: SparkSession, root: str) -> DataFrame:
    """Company slug of each distinct result URL: the segment after 'company', else the last segment."""
    return DS.slugs_from_urls(DS.result_links(T.search_responses(spark, root)))


def approx_link_counts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct result URLs per query from mergeable HLL sketches (exact for small counts)."""
    links = DS.result_links(T.search_responses(spark, root))
    return links.groupBy("query").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("url", 14)).cast("bigint").alias("approx_urls")
    )


def top_hits_per_search(spark: SparkSession, root: str) -> DataFrame:
    """First N links of the latest stored response of every campaign request, N per campaign."""
    p = _plan(spark, root)
    return DS.top_hits(p.all_requests, p.latest, p.campaigns)


def event_search_requests(spark: SparkSession, root: str) -> DataFrame:
    """Search requests of event-mode campaigns, distinct in first-seen order."""
    return _plan(spark, root).requests(DS.EVENT_MODE)


def company_search_requests(spark: SparkSession, root: str) -> DataFrame:
    """Search requests of company-mode campaigns, distinct in first-seen order."""
    return _plan(spark, root).requests(DS.COMPANY_MODE)


def company_slug_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Candidate company slugs per filter name of company-only campaigns, from stored company lookups."""
    return _plan(spark, root).discovered.select("campaign_id", "name", "pos", "slug")


def company_slug_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Each campaign's resolved slugs: given slugs, then discovered slugs of names no given slug contains."""
    return _plan(spark, root).resolved


def company_slug_resolution_sequential(spark: SparkSession, root: str) -> DataFrame:
    """Resolved slugs when names are visited in order and skipped against every slug so far."""
    p = _plan(spark, root)
    return DS.resolve_company_slugs_sequential(p.campaigns, p.discovered)


def keyword_candidate_urls(spark: SparkSession, root: str, top_up: bool = False) -> DataFrame:
    """Distinct candidate post URLs of keyword runs, optionally topped up from feed results."""
    return _plan(spark, root).keyword_candidates(top_up)


def campaign_candidate_urls(spark: SparkSession, root: str) -> DataFrame:
    """Distinct candidate URLs of dashboard campaigns: site hits of their requests, or the pasted list."""
    return _plan(spark, root).dashboard_candidates


def candidate_pages(spark: SparkSession, root: str) -> DataFrame:
    """Latest stored fetch of every campaign candidate URL and whether it is usable."""
    return _plan(spark, root).candidate_pages


def fetch_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Every candidate URL of any campaign that still lacks a usable page, with its earlier attempts."""
    plan = _plan(spark, root)
    return DS.fetch_worklist(plan.candidate_pages, plan.pages)


def company_posts(spark: SparkSession, root: str) -> DataFrame:
    """Fetched campaign posts that look authored by the campaign's companies."""
    return _plan(spark, root).company_posts()


def date_window_posts(spark: SparkSession, root: str) -> DataFrame:
    """Fetched campaign posts whose local publish date lies in the campaign's bounds (undated kept)."""
    return _plan(spark, root).date_window_posts()


def post_report(spark: SparkSession, root: str, preview: bool = False, out: str | None = None) -> DataFrame:
    """The report of kept campaign posts, exported as CSV with a header and quoted fields."""
    base = _out(spark, out)
    report = spark.read.parquet(SK.write_table(_plan(spark, root).report(preview), f"{base}/post_report"))
    SK.write_csv_report(report, f"{base}/post_report_csv")
    return report.withColumn("date_published", F.col("date_published").cast("timestamp_ntz"))


def page_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """First outcome of every dashboard candidate: fetch_failed, wrong_company, out_of_range or kept."""
    return _plan(spark, root).outcomes()


def run_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign: requests built, distinct candidates, candidates fetched and posts kept."""
    return _plan(spark, root).run_counts()


def company_engagement_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Per company-only campaign and filter name: KPIs of the date-window posts that name alone matches."""
    return _plan(spark, root).company_comparison()


def corpus_search(spark: SparkSession, root: str) -> DataFrame:
    """Answer campaign requests from the parsed corpus instead of a web search."""
    p = _plan(spark, root)
    corpus = _latest_per_url(X.filled_url(_posts(spark, root)).select(
        "url", "page_id", "fetched_at", "title", "content", "description", "likes", "comments"))
    requests = p.dashboard_requests.join(p.campaigns.select("campaign_id", "results_per_search"), "campaign_id")
    return search_corpus(corpus, requests)


# -- master table ---------------------------------------------------------------------------

def master_rows(spark: SparkSession, root: str, shape: str = "keyword") -> DataFrame:
    """Parsed posts of usable pages projected to one of the master row shapes."""
    return MS.master_rows(X.filled_url(_posts(spark, root)), shape, keep=("page_id",))


def master_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fold keyword-shaped rows of every usable fetched page into the stored master; write a new version."""
    posts = X.filled_url(_posts(spark, root)).filter(F.col("fetched_url").isNotNull())
    incoming = MS.master_rows(posts, "keyword", keep=("fetched_at", "page_id"))
    return update_master(spark, root, _out(spark, out), incoming, "keyword", "upsert").drop("last_run")


def master_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The stored master with shape, url_count and images_valid; URLs stored more than once are reported."""
    checked = MS.checked_master(T.read_master(spark, T.table_path(root, "master_posts")))
    SK.write_table(MS.key_audit(T.read_master(spark, T.table_path(root, "master_posts"))),
                   f"{_out(spark, out)}/master_duplicate_urls")
    return checked


def master_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Master URLs stored more than once, with the number of copies and whether they are identical."""
    return MS.key_audit(T.read_master(spark, T.table_path(root, "master_posts")))


def html_file_scan(spark: SparkSession, root: str) -> DataFrame:
    """The folder's HTML files (name ends in .html, any case), decoded as UTF-8 with invalid bytes dropped."""
    return RC.decoded_html_files(T.crawled_pages(spark, root))


def storage_keys(spark: SparkSession, root: str) -> DataFrame:
    """Storage key of every stored page: fetched URL, else parsed URL (extended rules), else file name."""
    pages = T.crawled_pages(spark, root)
    folder = X.usable(pages.filter(F.col("fetched_url").isNull()))
    parsed = X.parse_posts(folder, profile="extended", keep=("page_id",)).select(
        "page_id", F.nullif(F.col("url"), F.lit("")).alias("parsed_url")
    )
    base = F.coalesce(F.col("fetched_url"), F.col("parsed_url"), F.col("source_file"))
    return pages.select("page_id", "fetched_url", "source_file").join(parsed, "page_id", "left").select(
        "page_id", TX.storage_key(base).alias("storage_key")
    )


def page_archive(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Latest raw HTML per storage key of fetched pages; written as one archived page per key."""
    archive = RC.page_archive(T.crawled_pages(spark, root))
    path = SK.write_keyed(archive, f"{_out(spark, out)}/page_archive", "storage_key", RC.PAGE_ARCHIVE)
    return spark.read.schema(RC.PAGE_ARCHIVE).parquet(path)


def record_archive(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The latest full parsed record per storage key of fetched pages; written with its JSON-LD."""
    base = _out(spark, out)
    fetched = T.crawled_pages(spark, root).filter(F.col("fetched_url").isNotNull())
    records = written(RC.page_records(X.filled_url(X.parse_posts(X.usable(fetched)))))
    path = SK.write_keyed(records, f"{base}/record_archive", "storage_key", RC.RECORD_STORE, order=RC.RECORD_ORDER)
    return spark.read.schema(RC.RECORD_STORE).parquet(path).select(
        "storage_key", "page_id", "url", "title", "content", "likes", "comments", "author", "date_published", "images")


def record_store_update(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One store of full post records over saved record files, fetched pages and folder files: the latest per storage key.

    Records are kept whole, whatever the order in which they arrive; the store
    itself also holds description, shared URL, JSON-LD and source.
    """
    return update_record_store(spark, root, _out(spark, out)).select(
        "storage_key", "record_time", "page_id", "url", "title", "author", "content", "likes", "comments", "date_published", "images")


def master_rebuild(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """A new master from the saved records alone, so that a lost or corrupt one needs no new fetches."""
    return rebuild_master(spark, root, _out(spark, out)).select(*MS.SHAPES["keyword"])


def run_json_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each usable page's full post record as one JSON object, its JSON-LD nested; also written as a JSON set."""
    posts = written(X.filled_url(_posts(spark, root)).select("page_id", "n_jsonld", "n_objects", *RECORD_FIELDS))
    SK.write_json_set(posts.select(*RECORD_FIELDS), f"{_out(spark, out)}/run_records")
    return posts.select("page_id", "url", "n_jsonld", "n_objects", SK.record_json(list(RECORD_FIELDS)).alias("record"))


def saved_record_import(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed post records from saved JSON record files; empty or undecodable files are quarantined."""
    files = T.record_files(spark, root)
    base = _out(spark, out)
    SK.write_table(RC.record_quarantine(files), f"{base}/record_quarantine")
    return spark.read.parquet(SK.write_table(RC.import_records(files), f"{base}/records")).drop("raw_jsonld")


# -- runs ---------------------------------------------------------------------------------------

def keyword_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Keyword runs end to end; returns the run's records and writes archives, records, run JSON and a master version."""
    return run_keywords(spark, root, _out(spark, out))


def folder_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Folder run end to end; returns the updated master and writes records, run JSON and a master version."""
    return ingest_folder(spark, root, _out(spark, out)).drop("last_run")


def campaign_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Dashboard campaigns end to end; returns KPIs per campaign and writes reports, JSON sets and a master version."""
    return run_campaigns(spark, root, _out(spark, out))


def successive_runs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The folder, keyword and dashboard runs on one master; each row names the last run that wrote it, or 'stored'."""
    return run_all(spark, root, _out(spark, out)).select(
        "url", "title", "author", "content", "likes", "comments", "date_published", F.coalesce("last_run", F.lit("stored")).alias("last_run"))


def page_stream_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Streams stored pages into the master by URL, restart-safe; returns the master after catching up."""
    base = _out(spark, out)
    return ingest_page_stream(spark, T.table_path(root, "crawled_pages"), T.table_path(root, "master_posts"), base)


def stream_post_parse(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Streams stored pages into an append-only posts table, exactly once per page; returns the table."""
    return parse_page_stream(spark, T.table_path(root, "crawled_pages"), _out(spark, out))

