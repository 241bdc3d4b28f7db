"""Campaign plans: from campaign requests to kept posts, reports and KPIs.

``CampaignPlan`` wires the stored tables into the shared intermediate
DataFrames (links, latest responses, resolved slugs, requests, candidates,
fetched pages, parsed campaign posts).  Each is a lazy plan; Spark reuses
identical exchanges within one query, and only pages that some campaign
actually fetched are parsed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions import dates as D
from postlake.functions import text as TX
from postlake.operators import discovery as DS
from postlake.operators import extract as X
from postlake.operators import filters as FL
from postlake.operators import metrics as M
from postlake.session import written


@dataclass
class CampaignPlan:
    campaigns: DataFrame
    responses: DataFrame
    pages: DataFrame
    _memo: dict = field(default_factory=dict)

    # Intermediates that are written, since several later steps use them.
    WRITTEN = frozenset({"slug_arrays", "dash_cands", "cands", "cand_pages"})

    def _get(self, name: str, build):
        """Build an intermediate once."""
        if name not in self._memo:
            df = build()
            self._memo[name] = written(df) if name in self.WRITTEN else df
        return self._memo[name]

    # discovery ------------------------------------------------------------------
    @property
    def links(self) -> DataFrame:
        return self._get("links", lambda: DS.result_links(self.responses))

    @property
    def latest(self) -> DataFrame:
        return self._get("latest", lambda: DS.latest_links(self.responses, self.links))

    @property
    def discovered(self) -> DataFrame:
        return self._get("discovered", lambda: DS.discover_company_slugs(self.campaigns, self.responses, self.links))

    @property
    def resolved(self) -> DataFrame:
        return self._get("resolved", lambda: DS.resolve_company_slugs(self.campaigns, self.discovered))

    @property
    def slug_arrays(self) -> DataFrame:
        return self._get("slug_arrays", lambda: DS.resolved_slug_arrays(self.resolved))

    @property
    def dashboard_requests(self) -> DataFrame:
        return self._get("dash_requests", lambda: DS.search_requests(self.campaigns, self.slug_arrays, DS.EVENT_MODE)
                         .unionByName(DS.search_requests(self.campaigns, self.slug_arrays, DS.COMPANY_MODE)))

    def requests(self, mode: str) -> DataFrame:
        return self.dashboard_requests.join(self.campaigns.filter(F.col("mode") == mode).select("campaign_id"),
                                            "campaign_id", "left_semi")

    @property
    def all_requests(self) -> DataFrame:
        """Every campaign request that takes top hits: event, company and keyword 'P "k"'."""
        kw = DS.keyword_requests(self.campaigns).select("campaign_id", "query")
        return self.dashboard_requests.select("campaign_id", "query").unionByName(kw)

    @property
    def dashboard_candidates(self) -> DataFrame:
        return self._get("dash_cands", lambda: DS.dashboard_candidates(
            self.campaigns, self.dashboard_requests.select("campaign_id", "query"), self.latest))

    def keyword_candidates(self, top_up: bool = False) -> DataFrame:
        return self._get(f"kw_cands:{top_up}", lambda: DS.keyword_candidates(self.campaigns, self.latest, top_up))

    @property
    def candidates(self) -> DataFrame:
        return self._get("cands", lambda: self.dashboard_candidates.unionByName(self.keyword_candidates()))

    @property
    def dashboard_pages(self) -> DataFrame:
        """Dashboard candidates with the page_id of their latest fetch and whether it is usable."""
        dashboards = self.campaigns.filter(F.col("mode").isin(*DS.DASHBOARD_MODES))
        return self.candidate_pages.join(dashboards, "campaign_id", "left_semi")

    @property
    def candidate_pages(self) -> DataFrame:
        return self._get("cand_pages", lambda: DS.attach_pages(self.candidates, self.latest_fetches, self.usable_pages))

    @property
    def latest_fetches(self) -> DataFrame:
        return self._get("latest_fetches", lambda: DS.latest_fetches(self.candidates, self.pages))

    @property
    def usable_pages(self) -> DataFrame:
        """The pages that some candidate fetched, read once from the store."""
        return self._get("usable_pages", lambda: DS.usable_pages(self.latest_fetches, self.pages))

    # posts -------------------------------------------------------------------------
    @property
    def parsed(self) -> DataFrame:
        """Standard-profile posts of every page that some candidate fetched, parsed once per page."""
        return self._get("parsed", lambda: X.parse_posts(self.usable_pages))

    @property
    def params(self) -> DataFrame:
        return self._get("params", lambda: FL.with_company_params(self.campaigns, self.slug_arrays))

    @property
    def posts(self) -> DataFrame:
        """Fetched candidates of dashboard campaigns with their post and campaign parameters."""
        return self._get("posts", lambda: self._with_posts(self.dashboard_pages))

    @property
    def all_posts(self) -> DataFrame:
        """The same for all campaigns, keyword runs included."""
        return self._get("all_posts", lambda: self._with_posts(self.candidate_pages))

    def _with_posts(self, candidates: DataFrame) -> DataFrame:
        """Fetched candidates joined to their posts.

        url is the post's url, or the candidate URL when empty; candidate_url
        keeps the candidate.  Adds company_ok and date_ok.
        """
        joined = (
            candidates.filter("fetched").select("campaign_id", F.col("url").alias("candidate_url"), "page_id")
            .join(self.parsed.drop("fetched_url"), "page_id")
            .withColumn("url", F.coalesce(F.nullif(F.col("url"), F.lit("")), F.col("candidate_url")))
            .join(self.params, "campaign_id")
        )
        return joined.withColumn("company_ok", FL.company_kept()).withColumn("date_ok", FL.date_kept())

    def company_posts(self) -> DataFrame:
        return self.all_posts.filter("company_ok").select("campaign_id", F.col("candidate_url").alias("url"), "page_id")

    def date_window_posts(self) -> DataFrame:
        return self.all_posts.filter("date_ok").select("campaign_id", F.col("candidate_url").alias("url"), "page_id")

    @property
    def kept(self) -> DataFrame:
        return M.with_engagement(self.posts.filter(F.col("company_ok") & F.col("date_ok")))

    def report(self, preview: bool = False) -> DataFrame:
        """One row per kept (campaign, candidate): UTC date, zero-filled counts and engagement."""
        title = F.coalesce(F.col("title"), F.substring("content", 1, 120)) if preview else F.col("title")
        return self.kept.select(
            "campaign_id", "candidate_url", "url", title.alias("title"), "author",
            F.expr(D.utc_time("date_published")).alias("date_published"),
            "likes", "comments", "reposts", "engagement",
        )

    def outcomes(self) -> DataFrame:
        """Each dashboard candidate's first outcome: fetch_failed, wrong_company, out_of_range or kept."""
        cands = self.dashboard_pages
        flags = self.posts.select("campaign_id", F.col("candidate_url").alias("url"), "company_ok", "date_ok")
        joined = cands.join(flags, ["campaign_id", "url"], "left")
        outcome = (
            F.when(~F.col("fetched") | F.col("company_ok").isNull(), F.lit("fetch_failed"))
            .when(~F.col("company_ok"), F.lit("wrong_company"))
            .when(~F.col("date_ok"), F.lit("out_of_range"))
            .otherwise(F.lit("kept"))
        )
        return joined.select("campaign_id", "url", outcome.alias("outcome"))

    def campaign_kpis(self) -> DataFrame:
        """The seven KPIs per dashboard campaign over its kept posts; zeros and NULL means when none."""
        dash = self.campaigns.filter(F.col("mode").isin(*DS.DASHBOARD_MODES)).select("campaign_id")
        per = M.kpis(self.kept, by=["campaign_id"])
        return M.fill_missing_kpis(dash.join(per, "campaign_id", "left")).select(
            "campaign_id", *M.TOTALS, *M.AVERAGES
        )

    def company_comparison(self) -> DataFrame:
        """Per (campaign, filter company): KPIs of the date-window posts that this name alone matches."""
        names = (
            DS.campaign_terms(self.campaigns.filter("only_company"))
            .filter(F.col("kind") == "filter_company").select("campaign_id", F.col("term").alias("name")).distinct()
        )
        window_posts = M.with_engagement(self.all_posts.filter("date_ok"))
        per_name = (
            window_posts.join(names, "campaign_id")
            .withColumn("names", F.array(TX.normalize(F.col("name"))))
            .filter(F.coalesce(FL.company_match(), F.lit(False)))
            .groupBy("campaign_id", "name").agg(
                F.count(F.lit(1)).cast("bigint").alias("total_posts"),
                F.sum("likes").cast("bigint").alias("total_likes"),
                F.sum("comments").cast("bigint").alias("total_comments"),
                M.rounded_mean("engagement").alias("avg_engagement"),
            )
        )
        return M.fill_missing_kpis(names.join(per_name, ["campaign_id", "name"], "left")).select(
            "campaign_id", "name", "total_posts", "total_likes", "total_comments", "avg_engagement"
        )

    def run_counts(self) -> DataFrame:
        """Per campaign: requests built, distinct candidates, candidates fetched and posts kept."""
        reqs = self.dashboard_requests.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("n_requests"))
        kw = DS.keyword_requests(self.campaigns).groupBy("campaign_id").agg(F.count(F.lit(1)).alias("n_kw"))
        cp = self.candidate_pages.groupBy("campaign_id").agg(
            F.count(F.lit(1)).alias("n_candidates"), F.count_if("fetched").alias("n_fetched")
        )
        kept = self.outcomes().filter(F.col("outcome") == "kept").groupBy("campaign_id").agg(
            F.count(F.lit(1)).alias("n_kept")
        )
        is_kw = F.col("mode") == DS.KEYWORD_MODE
        zero = F.lit(0).cast("bigint")
        out = (
            self.campaigns.select("campaign_id", "mode")
            .join(reqs, "campaign_id", "left").join(kw, "campaign_id", "left")
            .join(cp, "campaign_id", "left").join(kept, "campaign_id", "left")
        )
        return out.select(
            "campaign_id",
            F.when(is_kw, F.coalesce("n_kw", zero)).otherwise(F.coalesce("n_requests", zero)).cast("bigint").alias("n_requests"),
            F.coalesce("n_candidates", zero).cast("bigint").alias("n_candidates"),
            F.coalesce("n_fetched", zero).cast("bigint").alias("n_fetched"),
            F.when(is_kw, F.coalesce("n_fetched", zero)).otherwise(F.coalesce("n_kept", zero)).cast("bigint").alias("n_kept"),
        )
