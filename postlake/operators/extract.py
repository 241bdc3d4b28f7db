"""From stored pages to typed post records.

One tokenizer pass per page (``markup.with_markup``) yields raw parts; every
rule after that is a native Spark expression over those parts and over the
page's JSON-LD values as VARIANT.  Nothing here shuffles: each page becomes one
post in the same task, so the job scales with the number of input splits.

Profiles:
  standard  the main rules
  extended  the folder run's rules: name= meta tags where no property= tag
            has content, a description meta fallback, string authors taken from lists
  minimal   the dashboard's fallback reader: whole scripts only, the last body
            wins, plain integer counters, URL from the canonical link only
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions import dates as D
from postlake.functions import numbers as N
from postlake.functions import variant as V
from postlake.functions.variant import Expr, lam, let
from postlake.operators.markup import with_markup
from postlake.session import PARSE_PARTITIONS

POST_TYPES = ("SocialMediaPosting", "VideoObject")
IMAGE_KEYS = ("thumbnailUrl", "image", "thumbnail", "thumbnailImage")
AUTHOR_KEYS = ("author", "creator", "publisher")

# Like or comment count in page text: digits, commas and dots, an optional
# K/M suffix, white space, then the word; the word is case-sensitive.
TEXT_LIKES = r"(?U)([\d,.]+[KMkm]?)\s+likes?\b"
TEXT_COMMENTS = r"(?U)([\d,.]+[KMkm]?)\s+comments?\b"

POST_COLUMNS = (
    "page_id", "fetched_url", "source_file", "url", "title", "description", "content", "author",
    "date_published", "images", "shared_url", "likes", "comments", "reposts", "n_jsonld",
)
PAGE_KEEP = ("page_id", "fetched_url", "source_file", "fetched_at")


# -- pages -----------------------------------------------------------------------

def usable(pages: DataFrame) -> DataFrame:
    """Pages with a non-empty body and no HTTP error (status NULL or 200)."""
    return pages.filter(
        F.col("raw_html").isNotNull() & (F.length("raw_html") > 0)
        & (F.col("status").isNull() | (F.col("status") == 200))
    )


def spread(pages: DataFrame) -> DataFrame:
    """Pages dealt to as many partitions as the session's ``PARSE_PARTITIONS`` says, or left in place."""
    partitions = pages.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return pages.repartition(int(partitions)) if partitions else pages


def scan(pages: DataFrame, keep: tuple[str, ...] = PAGE_KEEP, html_col: str = "raw_html") -> DataFrame:
    """Pages with their markup parts in ``doc``; only ``keep`` columns ride along."""
    cols = [c for c in keep if c in pages.columns] + [html_col]
    return with_markup(spread(pages.select(*cols)), html_col=html_col)


def filled_url(posts: DataFrame) -> DataFrame:
    """Posts with an empty url replaced by the fetched URL."""
    return posts.withColumn("url", F.coalesce(F.nullif(F.col("url"), F.lit("")), F.col("fetched_url")))


# -- JSON-LD and the posting -------------------------------------------------------

def _is_posting(o: Expr) -> Expr:
    v = f"{o}.v"

    def typed(t: Expr) -> Expr:
        return f"(contains({t}, '{POST_TYPES[0]}') OR contains({t}, '{POST_TYPES[1]}'))"

    keyed = f"({V.field(v, 'articleBody')} IS NOT NULL OR {V.field(v, 'interactionStatistic')} IS NOT NULL)"
    return f"({o}.kind = 'object' AND coalesce({let(V.type_text(v), typed)} OR {keyed}, false))"


def with_posting(docs: DataFrame) -> DataFrame:
    """Add ``objs`` (the page's JSON-LD values), ``posting_pos``, ``posting`` and ``posting_type``.

    The posting is the first object typed as a social posting or video, or
    that has an articleBody or interactionStatistic key, even with a null
    value.  '@graph' wrappers are not opened.
    """
    as_struct = lam(lambda x: f"named_struct('kind', {x}.kind, 'v', try_parse_json({x}.json))")
    pos = lam(lambda o, i: f"CASE WHEN {_is_posting(o)} THEN {i} END", 2)
    return (
        docs.withColumn("objs", F.expr(f"transform(doc.jsonld, {as_struct})"))
        .withColumn("posting_pos", F.expr(f"array_min(transform(objs, {pos}))"))
        .withColumn("posting", F.expr("get(objs, posting_pos).v"))
        .withColumn("posting_type", F.expr(f"CASE WHEN posting IS NOT NULL THEN {V.type_text('posting')} END"))
    )


def jsonld_table(docs: DataFrame) -> DataFrame:
    """One row per JSON-LD value of each page: page_id, pos, kind, json."""
    return docs.select("page_id", F.posexplode("doc.jsonld").alias("pos", "value")).select(
        "page_id", F.col("pos").cast("int").alias("pos"), "value.kind", "value.json"
    )


# -- head fallbacks -----------------------------------------------------------------

def _first_content(attribute: str, key: str) -> Expr:
    """Content of the first meta tag with this attribute value, if non-empty."""
    hit = lam(lambda m: f"coalesce({m}.{attribute} = {V.sql_string(key)}, false)")
    return f"nullif(get(filter(doc.metas, {hit}), 0).content, '')"


def meta_content(key: str, by_name: bool = False) -> Expr:
    """Content of the first meta whose property is key; with by_name, one whose name is key fills a missing or empty one."""
    found = _first_content("property", key)
    return f"coalesce({found}, {_first_content('name', key)})" if by_name else found


def head_fields(by_name: bool = False) -> dict[str, Expr]:
    og_url = meta_content("og:url", by_name)
    canonical = "nullif(doc.canonical, '')"
    return {
        "og_title": meta_content("og:title", by_name),
        "og_description": meta_content("og:description", by_name),
        "og_url": og_url,
        "og_image": meta_content("og:image", by_name),
        "canonical": canonical,
        "title_tag": "doc.title",
        "url": f"coalesce({og_url}, {canonical})",
    }


# -- posting fields ------------------------------------------------------------------

def author(p: Expr, lenient_lists: bool = False) -> Expr:
    """Name of the first non-empty author, creator or publisher, whatever its shape."""
    def of_list(first: Expr) -> Expr:
        named = f"CASE WHEN {V.is_object(first)} THEN {V.text(V.first_nonempty(V.field(first, 'name')))}"
        loose = f" WHEN {first} IS NOT NULL THEN {V.text_of(first)}" if lenient_lists else ""
        return f"({named}{loose} END)"

    def of(a: Expr) -> Expr:
        return (
            f"(CASE WHEN {V.is_object(a)} THEN {V.text(V.first_nonempty(V.field(a, 'name'), V.field(a, 'url')))}"
            f" WHEN {V.is_string(a)} THEN {V.text_of(a)}"
            f" WHEN {V.is_array(a)} THEN {let(f'get({V.as_array(a)}, 0)', of_list)} END)"
        )

    return let(V.first_nonempty(*(V.field(p, k) for k in AUTHOR_KEYS)), of)


def image_of(v: Expr) -> Expr:
    """A string value itself, or an object's non-empty url."""
    def of(x: Expr) -> Expr:
        return (
            f"(CASE WHEN {V.is_string(x)} THEN {V.text_of(x)}"
            f" WHEN {V.is_object(x)} AND {V.nonempty(V.field(x, 'url'))} THEN {V.text(V.field(x, 'url'))} END)"
        )

    return let(v, of)


def object_url(v: Expr) -> Expr:
    """The non-empty url of an object value, as text."""
    def of(x: Expr) -> Expr:
        return f"(CASE WHEN {V.is_object(x)} AND {V.nonempty(V.field(x, 'url'))} THEN {V.text(V.field(x, 'url'))} END)"

    return let(v, of)


def counters(p: Expr) -> Expr:
    """The posting's own counters as ARRAY<STRUCT<pos, type, raw, value>>, objects only.

    interactionStatistic if non-empty, else interactionStatistics; a single
    object counts as a list of one.  Counters nested in comments or authors
    are never read.
    """
    items = V.as_list(V.first_nonempty(V.field(p, "interactionStatistic"), V.field(p, "interactionStatistics")))

    def one(c: Expr, i: Expr) -> Expr:
        def of(raw: Expr) -> Expr:
            return (
                f"named_struct('pos', {i}, 'is_object', {V.is_object(c)},"
                f" 'type', {V.text(V.field(c, 'interactionType'))},"
                f" 'raw', to_json({raw}), 'value', {N.counter_value(raw)})"
            )

        return let(V.first_nonempty(V.field(c, "userInteractionCount"), V.field(c, "interactionCount")), of)

    return f"filter(transform({items}, {lam(one, 2)}), {lam(lambda c: f'{c}.is_object')})"


def last_value(cs: Expr, pred) -> Expr:
    return f"try_element_at(filter({cs}, {lam(pred)}), -1).value"


def comments_under(p: Expr) -> Expr:
    """The posting's comments as ARRAY<STRUCT<pos, commenter, text, date, likes>>, by the rules for the posting itself.

    A single object counts as a list of one.  Elements that are no objects are
    skipped but counted in pos; replies inside a comment are not opened.
    """
    def one(c: Expr, i: Expr) -> Expr:
        written = V.text(V.first_nonempty(V.field(c, "datePublished"), V.field(c, "uploadDate")))
        return (
            f"CASE WHEN {V.is_object(c)} THEN named_struct('pos', {i}, 'commenter', {author(c)},"
            f" 'text', {V.text(V.first_nonempty(V.field(c, 'text')))}, 'date_published', {let(written, D.normalize_date)},"
            f" 'likes', CAST(coalesce({let(counters(c), lambda cs: last_value(cs, is_like))}, 0) AS BIGINT)) END"
        )

    return f"array_compact(transform({V.as_list(V.field(p, 'comment'))}, {lam(one, 2)}))"


def is_like(c: Expr) -> Expr:
    return f"coalesce(contains(lower({c}.type), 'like'), false)"


def is_comment(c: Expr) -> Expr:
    return f"coalesce(NOT contains(lower({c}.type), 'like') AND contains(lower({c}.type), 'comment'), false)"


def is_share(c: Expr) -> Expr:
    return f"coalesce(contains(lower({c}.type), 'share') OR contains(lower({c}.type), 'resha'), false)"


def text_count(text: Expr, pattern: str) -> Expr:
    return N.short_number(f"nullif(regexp_extract({text}, r'{pattern}', 1), '')")


def jsonld_authors(objs: Expr) -> Expr:
    """Per JSON-LD object, its first non-empty author/creator/publisher as name, url and string text."""
    def of(a: Expr) -> Expr:
        obj = V.is_object(a)
        return (
            f"named_struct('name', CASE WHEN {obj} THEN {V.text(V.field(a, 'name'))} END,"
            f" 'url', CASE WHEN {obj} THEN {V.text(V.first_nonempty(V.field(a, 'url'), V.field(a, 'sameAs')))} END,"
            f" 'text', CASE WHEN {V.is_string(a)} THEN {V.text_of(a)} END)"
        )

    def one(o: Expr) -> Expr:
        return let(V.first_nonempty(*(V.field(f"{o}.v", k) for k in AUTHOR_KEYS)), of)

    objects_only = lam(lambda o: f"{o}.kind = 'object'")
    return f"transform(filter({objs}, {objects_only}), {lam(one)})"


def post_columns(df: DataFrame, profile: str = "standard", count_reposts: bool = False, comments_too: bool = False) -> DataFrame:
    """Post fields from ``doc`` and ``posting`` (see ``with_posting``) under the standard or extended rules.

    With ``comments_too``, ``comment_list`` holds the comments under the post.
    """
    extended = profile == "extended"
    head = head_fields(by_name=extended)
    description_meta = head["og_description"]
    if extended:
        description_meta = f"coalesce({description_meta}, {_first_content('name', 'description')})"
    p = "posting"
    staged = (
        df.withColumn("_counters", F.expr(counters(p)))
        .withColumn("_shared", F.expr(V.field(p, "sharedContent")))
        .withColumn("_raw_date", F.expr(V.text(V.first_nonempty(V.field(p, "datePublished"), V.field(p, "uploadDate")))))
    )
    shared_img = (
        f"CASE WHEN {V.is_object('_shared')} THEN"
        f" {object_url(V.first_nonempty(V.field('_shared', 'image'), V.field('_shared', 'thumbnail')))} END"
    )
    long_imgs = f"filter(doc.imgs, {lam(lambda s: f'length({s}) > 20')})"
    images = (
        "array_distinct(array_compact(concat("
        f"array({', '.join(image_of(V.field(p, k)) for k in IMAGE_KEYS)}),"
        f" array({shared_img}, {head['og_image']}), {long_imgs})))"
    )
    likes = f"coalesce({last_value('_counters', is_like)}, {text_count('doc.text', TEXT_LIKES)})"
    comments = f"coalesce({last_value('_counters', is_comment)}, {text_count('doc.text', TEXT_COMMENTS)})"
    reposts = last_value("_counters", is_share) if count_reposts else "CAST(NULL AS BIGINT)"
    exprs = {
        "url": head["url"],
        "title": f"coalesce({V.text(V.first_nonempty(V.field(p, 'headline'), V.field(p, 'name')))},"
                 f" {head['og_title']}, {head['title_tag']})",
        "description": f"coalesce({V.text(V.first_nonempty(V.field(p, 'description')))}, {description_meta})",
        "content": V.text(V.first_nonempty(V.field(p, "articleBody"), V.field(p, "headline"))),
        "author": author(p, lenient_lists=extended),
        "date_published": D.normalize_date("_raw_date"),
        "images": images,
        "shared_url": f"CASE WHEN {V.is_object('_shared')} THEN {object_url('_shared')} END",
        "likes": f"CAST({likes} AS BIGINT)",
        "comments": f"CAST({comments} AS BIGINT)",
        "reposts": f"CAST({reposts} AS BIGINT)",
        "n_jsonld": "CAST(size(doc.jsonld) AS INT)",
        "counters": "_counters",
        "counter_likes": f"CAST({last_value('_counters', is_like)} AS BIGINT)",
        "counter_comments": f"CAST({last_value('_counters', is_comment)} AS BIGINT)",
        "counter_reposts": f"CAST({last_value('_counters', is_share)} AS BIGINT)",
        "text_likes": f"CAST({text_count('doc.text', TEXT_LIKES)} AS BIGINT)",
        "text_comments": f"CAST({text_count('doc.text', TEXT_COMMENTS)} AS BIGINT)",
        "n_objects": f"CAST(size(filter(doc.jsonld, {lam(lambda x: f'{x}.kind = \'object\'')})) AS INT)",
        "raw_jsonld": f"transform(doc.jsonld, {lam(lambda x: f'{x}.json')})",
        "jsonld_authors": jsonld_authors("objs"),
        "bad_jsonld": "doc.bad_jsonld",
        "raw_date": "_raw_date",
    }
    if comments_too:
        exprs["comment_list"] = comments_under(p)
    passthrough = [c for c in df.columns if c not in ("doc", "objs", "posting")]
    return staged.select(*passthrough, *[F.expr(e).alias(name) for name, e in exprs.items()])


def parse_posts(pages: DataFrame, profile: str = "standard", count_reposts: bool = False,
                keep: tuple[str, ...] = PAGE_KEEP, html_col: str = "raw_html", comments_too: bool = False) -> DataFrame:
    """One post record per page, never failing on bad markup or JSON.

    Callers pass usable pages (see ``usable``).  Besides the record columns
    the result carries the ``keep`` columns, ``posting_pos``/``posting_type``,
    ``jsonld_authors`` for company matching, ``bad_jsonld`` and ``raw_date``.
    """
    if profile == "minimal":
        return parse_posts_minimal(pages, keep=keep, html_col=html_col)
    docs = scan(pages, keep=keep, html_col=html_col)
    return post_columns(with_posting(docs), profile=profile, count_reposts=count_reposts, comments_too=comments_too)


# -- minimal profile ---------------------------------------------------------------

def _minimal_counters(o: Expr) -> Expr:
    """Counters of one whole-script object, cut at the first one the plain reader rejects."""
    items = V.as_list(V.field(o, "interactionStatistic"))

    def flags(c: Expr) -> Expr:
        def of(t: Expr) -> Expr:
            return (
                f"named_struct('like', contains({t}, 'like'), 'comment', contains({t}, 'comment'),"
                f" 'share', contains({t}, 'share') OR contains({t}, 'resha'),"
                f" 'value', {N.plain_int(V.field(c, 'userInteractionCount'))}, 'is_object', {V.is_object(c)})"
            )

        return let(f"coalesce(lower({V.text(V.field(c, 'interactionType'))}), '')", of)

    def kept(cs: Expr) -> Expr:
        def failing(c: Expr, i: Expr) -> Expr:
            bad = f"NOT {c}.is_object OR (({c}.like OR {c}.comment OR {c}.share) AND {c}.value IS NULL)"
            return f"CASE WHEN {bad} THEN {i} END"

        return f"slice({cs}, 1, coalesce(array_min(transform({cs}, {lam(failing, 2)})), size({cs})))"

    return let(f"transform({items}, {lam(flags)})", kept)


def parse_posts_minimal(pages: DataFrame, keep: tuple[str, ...] = PAGE_KEEP, html_col: str = "raw_html") -> DataFrame:
    """Posts under the minimal rules: url, title, content, date_published, likes, comments, reposts.

    Each script is decoded whole; objects are visited in order.  An object
    with a non-empty articleBody sets content, and its non-empty headline and
    datePublished (raw) set title and date.  Counters of every object set
    likes, comments and reposts; a value that does not convert ends that
    object's counters.  The URL is the canonical link only.
    """
    docs = scan(pages, keep=keep, html_col=html_col)
    staged = docs.withColumn(
        "_objs", F.expr(f"transform(doc.whole_objects, {lam(lambda s: f'try_parse_json({s})')})")
    )
    bodies = f"filter(_objs, {lam(lambda x: V.nonempty(V.field(x, 'articleBody')))})"

    def last_field(key: str) -> Expr:
        hit = f"try_element_at(filter({bodies}, {lam(lambda x: V.nonempty(V.field(x, key)))}), -1)"
        return V.text(V.field(hit, key))

    staged = staged.withColumn("_cs", F.expr(f"flatten(transform(_objs, {lam(_minimal_counters)}))"))

    def last(flag: str) -> Expr:
        return f"CAST(try_element_at(filter(_cs, {lam(lambda c: f'{c}.{flag}')}), -1).value AS BIGINT)"

    exprs = {
        "url": "nullif(doc.canonical, '')",
        "title": last_field("headline"),
        "content": last_field("articleBody"),
        "date_published": last_field("datePublished"),
        "likes": last("like"),
        "comments": last("comment"),
        "reposts": last("share"),
    }
    passthrough = [c for c in docs.columns if c != "doc"]
    return staged.select(*passthrough, *[F.expr(e).alias(name) for name, e in exprs.items()])
