"""From campaign inputs and stored search responses to candidate post URLs.

Campaign term lists are split with array functions on each campaign row, and
search requests are generated per campaign as arrays, so building requests
never shuffles.  Search responses are decoded once into a links table; "the
latest response of a query" is a ``max_by`` aggregate, which combines on the
map side and so stays cheap even when one query was stored many times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions import text as TX
from postlake.functions import variant as V
from postlake.operators.markup import single_json
from postlake.session import written
from postlake.functions.variant import lam

# Term lists of a campaign: (column, kind, separator).
TERM_LISTS = (
    ("event_keywords", "event", "lines"),
    ("companies", "company", "lines"),
    ("post_urls", "url", "lines"),
    ("filter_companies", "filter_company", "commas"),
    ("filter_slugs", "filter_slug", "commas"),
)

DASHBOARD_MODES = ("Event search", "Company search", "Specific post URLs")
EVENT_MODE, COMPANY_MODE, URL_MODE, KEYWORD_MODE = "Event search", "Company search", "Specific post URLs", "Keyword run"

# Results read from one company lookup.
SLUG_LOOKUP_DEPTH = 6

# A company lookup request: site:<site>/company "<name>".
COMPANY_LOOKUP = r'^site:\S+/company "'


def _split(col: str, how: str):
    return TX.split_lines(F.col(col)) if how == "lines" else TX.split_commas(F.col(col))


def with_term_arrays(campaigns: DataFrame) -> DataFrame:
    """Add one array column per term list (events, companies, urls, filter_companies, filter_slugs)."""
    names = {"event": "events", "company": "companies_list", "url": "urls",
             "filter_company": "filter_names", "filter_slug": "filter_slug_list"}
    out = campaigns
    for col, kind, how in TERM_LISTS:
        out = out.withColumn(names[kind], F.coalesce(_split(col, how), F.array().cast("array<string>")))
    return out


def campaign_terms(campaigns: DataFrame) -> DataFrame:
    """One row per kept term: campaign_id, kind, pos (0-based among kept pieces), term.

    Line lists split on CR LF, LF or CR; comma lists on commas.  Pieces are
    trimmed, blanks dropped, repeats and case kept.
    """
    lists = F.array(*[
        F.struct(F.lit(kind).alias("kind"), _split(col, how).alias("terms")) for col, kind, how in TERM_LISTS
    ])
    return (
        campaigns.select("campaign_id", F.explode(lists).alias("l"))
        .select("campaign_id", F.col("l.kind").alias("kind"), F.posexplode("l.terms").alias("pos", "term"))
        .select("campaign_id", "kind", F.col("pos").cast("int").alias("pos"), "term")
    )


# -- search responses --------------------------------------------------------------

def decoded_responses(responses: DataFrame) -> DataFrame:
    """Responses with ``doc`` (the body as VARIANT), ``valid`` and a quarantine ``reason``."""
    doc = F.try_parse_json(single_json("body"))
    return (
        responses.withColumn("doc", doc)
        .withColumn("valid", F.expr(V.is_object("doc")))
        .withColumn(
            "reason",
            F.when(F.col("body").isNull(), F.lit("no_body"))
            .when(~F.col("valid"), F.lit("undecodable"))
            .when(F.expr(V.field("doc", "error")).isNotNull(), F.lit("error")),
        )
    )


def response_quarantine(responses: DataFrame) -> DataFrame:
    """Responses that give no results because their body is NULL, undecodable or an error object."""
    return decoded_responses(responses).filter(F.col("reason").isNotNull()).select("response_id", "reason")


def result_links(responses: DataFrame) -> DataFrame:
    """One row per kept result: response_id, campaign_id, query, requested_at, rank, url.

    rank is the 1-based position in organic_results; results without a link
    are dropped without renumbering the others.  Company lookups fall back to
    formattedUrl when link is missing or empty.  URLs are not altered.
    """
    decoded = decoded_responses(responses).filter("valid")
    results = decoded.select(
        "response_id", "campaign_id", "query", "requested_at",
        F.posexplode(F.expr(f"coalesce({V.as_array(V.field('doc', 'organic_results'))}, CAST(array() AS ARRAY<VARIANT>))"))
        .alias("i", "e"),
    )

    def link_of(key: str) -> str:
        return f"CASE WHEN {V.is_string(V.field('e', key))} THEN nullif({V.text(V.field('e', key))}, '') END"

    url = F.coalesce(
        F.expr(link_of("link")),
        F.when(F.col("query").rlike(COMPANY_LOOKUP), F.expr(link_of("formattedUrl"))),
    )
    return (
        results.select(
            "response_id", "campaign_id", "query", "requested_at",
            (F.col("i") + 1).cast("int").alias("rank"), url.alias("url"),
        )
        .filter(F.col("url").isNotNull())
    )


def latest_responses(responses: DataFrame) -> DataFrame:
    """For each query text, the valid response with the greatest (requested_at, response_id)."""
    valid = decoded_responses(responses).filter("valid")
    return valid.groupBy("query").agg(
        F.max_by("response_id", F.struct("requested_at", "response_id")).alias("response_id")
    )


def latest_links(responses: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Links of each query's latest response: query, rank, url."""
    links = result_links(responses) if links is None else links
    latest = latest_responses(responses)
    return links.join(latest, ["query", "response_id"], "left_semi").select("query", "rank", "url")


def filter_site_urls(links: DataFrame, site: str) -> DataFrame:
    """Links whose URL contains the site anywhere, case-sensitively (not a host check)."""
    return links.filter(F.col("url").contains(site))


def filter_post_urls(links: DataFrame, site: str) -> DataFrame:
    """Links that contain the site and a post path marker."""
    return links.filter(TX.is_post_url(F.col("url"), site))


def slugs_from_urls(urls: DataFrame) -> DataFrame:
    """url, slug for each distinct URL: the segment after 'company', else the last segment."""
    return urls.select("url").distinct().select("url", TX.slug_from_url(F.col("url")).alias("slug"))


# -- company slugs -------------------------------------------------------------------

def _quoted(*parts) -> F.Column:
    """concat of literal text and columns."""
    return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])


def slug_lookup_names(campaigns: DataFrame) -> DataFrame:
    """Distinct filter names of company-only campaigns with their first position and lookup request."""
    names = (
        campaign_terms(campaigns.filter("only_company"))
        .filter(F.col("kind") == "filter_company")
        .groupBy("campaign_id", F.col("term").alias("name")).agg(F.min("pos").alias("name_pos"))
    )
    return names.join(campaigns.select("campaign_id", "site"), "campaign_id").withColumn(
        "query", _quoted("site:", F.col("site"), '/company "', F.col("name"), '"')
    )


def discover_company_slugs(campaigns: DataFrame, responses: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Candidate company slugs per (campaign, filter name) from stored company lookups.

    The latest valid response of 'site:<site>/company "<name>"', results of
    rank 1 to 6 whose link contains '<site>/company'; each slug once, at its
    lowest rank.  Columns: campaign_id, name, name_pos, pos, slug.
    """
    names = slug_lookup_names(campaigns)
    hits = latest_links(responses, links).filter(F.col("rank") <= SLUG_LOOKUP_DEPTH)
    found = (
        names.join(hits, "query")
        .filter(F.col("url").contains(F.concat(F.col("site"), F.lit("/company"))))
        .withColumn("slug", TX.slug_from_url(F.col("url")))
        .filter(F.col("slug").isNotNull() & (F.col("slug") != ""))
        .groupBy("campaign_id", "name", "name_pos", "slug").agg(F.min("rank").alias("best_rank"))
    )
    w = Window.partitionBy("campaign_id", "name").orderBy("best_rank", "slug")
    return found.withColumn("pos", (F.row_number().over(w) - 1).cast("int")).select(
        "campaign_id", "name", "name_pos", "pos", "slug"
    )


def _slug_lists(campaigns: DataFrame, discovered: DataFrame) -> DataFrame:
    """Per resolving campaign: given slugs, and names in order with their discovered slugs."""
    resolving = with_term_arrays(campaigns).filter(F.col("only_company") & (F.size("filter_names") > 0))
    per_name = discovered.groupBy("campaign_id", "name", "name_pos").agg(
        F.expr("transform(array_sort(collect_list(struct(pos, slug))), x -> x.slug)").alias("slugs")
    )
    names = slug_lookup_names(campaigns).select("campaign_id", "name", "name_pos")
    named = names.join(per_name, ["campaign_id", "name", "name_pos"], "left").groupBy("campaign_id").agg(
        F.expr(
            "transform(array_sort(collect_list(struct(name_pos, name, coalesce(slugs, CAST(array() AS ARRAY<STRING>)) AS slugs))),"
            " x -> struct(x.name AS name, x.slugs AS slugs))"
        ).alias("named")
    )
    return resolving.select("campaign_id", F.col("filter_slug_list").alias("given")).join(named, "campaign_id", "left")


def _explode_resolved(df: DataFrame, col: str) -> DataFrame:
    return df.select("campaign_id", "given", F.posexplode(col).alias("pos", "slug")).select(
        "campaign_id", F.col("pos").cast("int").alias("pos"), "slug",
        F.when(F.array_contains("given", F.col("slug")), F.lit("given")).otherwise(F.lit("discovered")).alias("source"),
    )


def resolve_company_slugs(campaigns: DataFrame, discovered: DataFrame) -> DataFrame:
    """Given slugs first, then discovered slugs of names that no given slug already contains.

    A name is skipped when, lower-cased, it occurs inside a lower-cased given
    slug.  Repeats are removed keeping the first.  The result does not
    depend on lookup order.  Columns: campaign_id, pos, slug, source.
    """
    lists = _slug_lists(campaigns, discovered)
    kept = F.expr(
        "flatten(transform(filter(coalesce(named, array()),"
        " n -> NOT exists(given, g -> contains(lower(g), lower(n.name)))), n -> n.slugs))"
    )
    resolved = lists.withColumn("resolved", F.array_distinct(F.concat("given", kept)))
    return _explode_resolved(resolved, "resolved")


def resolve_company_slugs_sequential(campaigns: DataFrame, discovered: DataFrame) -> DataFrame:
    """As ``resolve_company_slugs``, but names are visited in order and skipped against every
    slug resolved so far, including those discovered for earlier names."""
    lists = _slug_lists(campaigns, discovered)
    folded = F.expr(
        "aggregate(coalesce(named, array()), array_distinct(given),"
        " (acc, n) -> CASE WHEN exists(acc, s -> contains(lower(s), lower(n.name))) THEN acc"
        " ELSE array_distinct(concat(acc, n.slugs)) END)"
    )
    return _explode_resolved(lists.withColumn("resolved", folded), "resolved")


def resolved_slug_arrays(resolved: DataFrame) -> DataFrame:
    """campaign_id, slugs (resolved slugs in order) for campaigns that resolved any."""
    return resolved.groupBy("campaign_id").agg(
        F.expr("transform(array_sort(collect_list(struct(pos, slug))), x -> x.slug)").alias("slugs")
    )


# -- search requests -------------------------------------------------------------------

def _request_expr(mode: str) -> str:
    """SQL that lists a campaign's requests in generation order, over events, companies, slugs and site."""
    P = "concat('site:', site, '/posts')"
    U = "concat('site:', site, '/feed/update')"

    def C(s: str) -> str:
        return f"concat('site:', site, '/company/', {s})"

    def q(*terms: str) -> str:
        return "concat_ws(' ', " + ", ".join(terms) + ")"

    def quote(t: str) -> str:
        return f"concat('\"', {t}, '\"')"

    def slug_pair(e: str) -> str:
        return lam(lambda s: f"array({q(C(s), quote(e))}, {q(P, quote(f'concat(site, {V.sql_string('/company/')}, {s})'), quote(e))})")

    if mode == EVENT_MODE:
        def per_event(e: str) -> str:
            return (
                f"concat(array({q(P, quote(e))}, {q(U, quote(e))}),"
                f" flatten(transform(slugs, {slug_pair(e)})),"
                f" flatten(transform(companies_list, {lam(lambda c: f'array({q(P, quote(e), quote(c))}, {q(U, quote(e), quote(c))})')})))"
            )

        return f"flatten(transform(events, {lam(per_event)}))"

    def per_company(c: str) -> str:
        def per_event(e: str) -> str:
            return (
                f"concat(flatten(transform(slugs, {slug_pair(e)})),"
                f" array({q(P, quote(e), quote(c))}, {q(U, quote(e), quote(c))}))"
            )

        slug_first = lam(lambda s: f"array({C(s)}, {q(C(s), quote(c))})")
        return (
            f"concat(flatten(transform(slugs, {slug_first})), array({q(P, quote(c))}, {q(U, quote(c))}),"
            f" flatten(transform(events, {lam(per_event)})))"
        )

    return f"flatten(transform(companies_list, {lam(per_company)}))"


def search_requests(campaigns: DataFrame, slugs: DataFrame, mode: str) -> DataFrame:
    """Requests of campaigns in ``mode`` ('Event search' or 'Company search'), distinct in first-seen order.

    ``slugs`` holds campaign_id, slugs (see ``resolved_slug_arrays``); a
    campaign without resolved slugs uses none.  Columns: campaign_id, pos, query.
    """
    base = with_term_arrays(campaigns.filter(F.col("mode") == mode)).join(slugs, "campaign_id", "left")
    base = base.withColumn("slugs", F.coalesce("slugs", F.array().cast("array<string>")))
    reqs = base.select("campaign_id", F.array_distinct(F.expr(_request_expr(mode))).alias("reqs"))
    return reqs.select("campaign_id", F.posexplode("reqs").alias("pos", "query")).select(
        "campaign_id", F.col("pos").cast("int").alias("pos"), "query"
    )


def keyword_requests(campaigns: DataFrame, prefix: str = "posts") -> DataFrame:
    """Keyword runs: one request 'site:<site>/<prefix> "k"' per distinct keyword k.

    Columns: campaign_id, keyword, query.
    """
    kw = with_term_arrays(campaigns.filter(F.col("mode") == KEYWORD_MODE))
    return kw.select("campaign_id", "site", F.explode(F.array_distinct("events")).alias("keyword")).select(
        "campaign_id", "keyword",
        _quoted("site:", F.col("site"), f"/{prefix} \"", F.col("keyword"), '"').alias("query"),
    )


def top_hits(requests: DataFrame, latest: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Links of each request's latest response with rank at most the campaign's results_per_search.

    ``requests`` holds campaign_id, query; ``latest`` holds query, rank, url.
    Columns: campaign_id, query, rank, url.
    """
    limits = campaigns.select("campaign_id", "results_per_search")
    return (
        requests.select("campaign_id", "query").distinct()
        .join(limits, "campaign_id")
        .join(latest, "query")
        .filter(F.col("rank") <= F.col("results_per_search"))
        .select("campaign_id", "query", "rank", "url")
    )


# -- candidate URLs and pages -----------------------------------------------------------

def keyword_candidates(campaigns: DataFrame, latest: DataFrame, top_up: bool = False) -> DataFrame:
    """Keyword run candidates: top results of 'P "k"' per keyword, post URLs of the site only.

    With ``top_up``, a keyword whose request returned fewer than N links gets
    the first missing number of links of 'U "k"'.  Columns: campaign_id, url.
    """
    sites = campaigns.select("campaign_id", "site", "results_per_search")
    posts = keyword_requests(campaigns, "posts")
    hits = top_hits(posts, latest, campaigns).join(posts, ["campaign_id", "query"]).select(
        "campaign_id", "keyword", "url"
    )
    if top_up:
        counts = hits.groupBy("campaign_id", "keyword").agg(F.count("*").alias("n"))
        feed = keyword_requests(campaigns, "feed/update")
        w = Window.partitionBy("campaign_id", "keyword").orderBy("rank")
        extra = (
            feed.join(latest, "query")
            .join(counts, ["campaign_id", "keyword"], "left")
            .join(sites, "campaign_id")
            .withColumn("i", F.row_number().over(w))
            .filter(F.col("i") <= F.col("results_per_search") - F.coalesce(F.col("n"), F.lit(0)))
            .select("campaign_id", "keyword", "url")
        )
        hits = hits.unionByName(extra)
    return (
        hits.join(sites, "campaign_id")
        .filter(TX.is_post_url(F.col("url"), F.col("site")))
        .select("campaign_id", "url").distinct()
    )


def dashboard_candidates(campaigns: DataFrame, requests: DataFrame, latest: DataFrame) -> DataFrame:
    """Event and company campaigns: top hits on the site; URL campaigns: the pasted list.

    ``requests`` holds campaign_id, query for event and company campaigns.
    Columns: campaign_id, url (distinct, exact strings).
    """
    searched = (
        top_hits(requests, latest, campaigns)
        .join(campaigns.select("campaign_id", "site"), "campaign_id")
        .filter(F.col("url").contains(F.col("site")))
        .select("campaign_id", "url")
    )
    pasted = (
        campaign_terms(campaigns.filter(F.col("mode") == URL_MODE))
        .filter(F.col("kind") == "url").select("campaign_id", F.col("term").alias("url"))
    )
    return searched.unionByName(pasted).distinct()


def latest_fetches(candidates: DataFrame, pages: DataFrame) -> DataFrame:
    """The latest fetch, by (fetched_at, page_id), of every candidate URL that was ever fetched: fetched_url, page_id, fetched_at, status.

    The URL must equal the fetched URL exactly.  Page bodies are not read.
    """
    urls = written(candidates.select(F.col("url").alias("fetched_url")).distinct())
    last = F.max_by(F.struct("page_id", "fetched_at", "status"), F.struct("fetched_at", "page_id")).alias("last")
    return written(pages.select("fetched_url", "page_id", "fetched_at", "status").join(urls, "fetched_url", "left_semi")
                   .groupBy("fetched_url").agg(last).select("fetched_url", "last.*"))


def usable_pages(latest: DataFrame, pages: DataFrame) -> DataFrame:
    """The pages of the ``latest`` fetches that gave a body with status 200.

    They are written, so that the bodies of all stored pages are read once,
    whatever is done with those that are wanted.
    """
    fetch = ["fetched_url", "page_id", "fetched_at"]
    wanted = written(latest.filter("status = 200").select(fetch))
    found = pages.filter((F.col("status") == 200) & (F.length("raw_html") > 0)).join(wanted, fetch, "left_semi")
    return written(found)


def attach_pages(candidates: DataFrame, latest: DataFrame, usable: DataFrame) -> DataFrame:
    """Each candidate (campaign_id, url) with the page_id of its latest fetch and whether it is usable.

    A URL that was never fetched has page_id NULL and fetched false.
    """
    good = usable.select("fetched_url", "page_id", F.lit(True).alias("fetched")).distinct()
    found = latest.select("fetched_url", "page_id").join(good, ["fetched_url", "page_id"], "left")
    return (
        candidates.join(found.withColumnRenamed("fetched_url", "url"), "url", "left")
        .select("campaign_id", "url", "page_id", F.coalesce("fetched", F.lit(False)).alias("fetched"))
    )


def fetch_worklist(candidate_pages: DataFrame, pages: DataFrame) -> DataFrame:
    """Candidate URLs without a usable page, with the campaigns that want them and what became of earlier attempts.

    Columns: url, campaigns, attempts, last_status, last_attempt_at.  Attempts
    are counted where the pages lie, so a URL that was tried very often is no
    burden to a single task, and page bodies are not read.
    """
    missing = written(candidate_pages.filter(~F.col("fetched")).groupBy("url").agg(F.count_distinct("campaign_id").alias("campaigns")))
    tries = (
        pages.select(F.col("fetched_url").alias("url"), "page_id", "fetched_at", "status").join(missing.select("url"), "url", "left_semi")
        .groupBy("url").agg(F.count(F.lit(1)).alias("attempts"), F.max_by(F.struct("status", "fetched_at"), F.struct("fetched_at", "page_id")).alias("last"))
    )
    return missing.join(tries, "url", "left").select(
        "url", "campaigns", F.coalesce("attempts", F.lit(0).cast("long")).alias("attempts"),
        F.col("last.status").alias("last_status"), F.col("last.fetched_at").alias("last_attempt_at"))


# -- the same results stated in SQL (DuckDB, tables registered as views by name) ---------

CAMPAIGN_TERMS_SQL = r"""
WITH lists AS (
    SELECT campaign_id, 'event' AS kind, regexp_split_to_array(event_keywords, '\r\n|\n|\r') AS parts FROM campaigns
    UNION ALL SELECT campaign_id, 'company', regexp_split_to_array(companies, '\r\n|\n|\r') FROM campaigns
    UNION ALL SELECT campaign_id, 'url', regexp_split_to_array(post_urls, '\r\n|\n|\r') FROM campaigns
    UNION ALL SELECT campaign_id, 'filter_company', string_split(filter_companies, ',') FROM campaigns
    UNION ALL SELECT campaign_id, 'filter_slug', string_split(filter_slugs, ',') FROM campaigns
), kept AS (
    SELECT campaign_id, kind,
           list_filter(list_transform(parts, lambda p: regexp_replace(p, '^\s+|\s+$', '', 'g')), lambda p: p <> '') AS terms
    FROM lists WHERE parts IS NOT NULL
)
SELECT campaign_id, kind, CAST(generate_subscripts(terms, 1) - 1 AS INTEGER) AS pos, unnest(terms) AS term
FROM kept
"""

SEARCH_RESULT_LINKS_SQL = r"""
WITH docs AS (
    SELECT response_id, campaign_id, query, requested_at, CAST(body AS JSON) AS doc
    FROM search_responses
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
), arrays AS (
    SELECT response_id, campaign_id, query, requested_at,
           CASE WHEN json_type(doc, '$.organic_results') = 'ARRAY' THEN json_extract(doc, '$.organic_results[*]') END AS arr
    FROM docs
), elements AS (
    SELECT response_id, campaign_id, query, requested_at,
           unnest(arr) AS el, unnest(generate_series(1, len(arr))) AS rank
    FROM arrays WHERE arr IS NOT NULL
), urls AS (
    SELECT response_id, campaign_id, query, requested_at, CAST(rank AS INTEGER) AS rank,
           coalesce(
               CASE WHEN json_type(el, '$.link') = 'VARCHAR' AND json_extract_string(el, '$.link') <> ''
                    THEN json_extract_string(el, '$.link') END,
               CASE WHEN regexp_matches(query, '^site:\S+/company "') AND json_type(el, '$.formattedUrl') = 'VARCHAR'
                         AND json_extract_string(el, '$.formattedUrl') <> ''
                    THEN json_extract_string(el, '$.formattedUrl') END) AS url
    FROM elements
)
SELECT * FROM urls WHERE url IS NOT NULL
"""

SITE_URLS_SQL = f"""
SELECT response_id, rank, url FROM ({SEARCH_RESULT_LINKS_SQL}) WHERE contains(url, 'social.example.com')
"""

POST_URLS_SQL = f"""
SELECT response_id, rank, url FROM ({SEARCH_RESULT_LINKS_SQL})
WHERE contains(url, 'social.example.com')
  AND (contains(url, '/posts/') OR contains(url, '/feed/update/') OR contains(url, '/activity:')
       OR contains(url, '/activity/'))
"""

COMPANY_SLUG_FROM_URL_SQL = f"""
WITH urls AS (SELECT DISTINCT url FROM ({SEARCH_RESULT_LINKS_SQL})),
paths AS (
    SELECT url, regexp_extract(regexp_replace(regexp_replace(url, '^[A-Za-z][A-Za-z0-9+.\\-]*:', ''),
                                              '^//[^/?#]*', ''), '^([^?#]*)', 1) AS path
    FROM urls
), segs AS (
    SELECT url, list_filter(string_split(path, '/'), lambda s: s <> '') AS segs FROM paths
)
SELECT url,
       CASE WHEN len(segs) = 0 THEN NULL
            WHEN list_position(segs, 'company') IS NOT NULL AND list_position(segs, 'company') < len(segs)
                THEN segs[list_position(segs, 'company') + 1]
            ELSE segs[len(segs)] END AS slug
FROM segs
"""

APPROX_LINK_COUNTS_SQL = f"""
SELECT query, count(DISTINCT url) AS approx_urls FROM ({SEARCH_RESULT_LINKS_SQL}) GROUP BY query
"""
