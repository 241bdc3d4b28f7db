"""Answering search requests from the parsed post corpus instead of a web search.

A request 'site:<prefix> "p1" "p2"' matches a post whose URL, without scheme
and a leading 'www.', starts with the prefix and whose normalized title,
content and description (joined by spaces) contain every normalized phrase.
Matches are ranked per request by likes + comments (NULL as 0) descending,
then URL, and the first results_per_search are kept.

Plan: each request is looked up by its longest word.  That word may be part of
a longer one in a post, so it is first joined to the distinct words of the
corpus on short character sequences.  Posts that hold one of the words found
are then tested for the whole phrases.  Requests without phrases are joined on
the post's URL, cut to the length of their prefix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.operators.filters import normalized
from postlake.session import written

# Matches of one request are ranked in this many groups first, then the best of all groups.
RANK_GROUPS = 256


def _words_containing(wanted: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Pairs (word, anchor) where a ``word`` of the vocabulary contains the wanted ``anchor``.

    They meet on the first three characters of the anchor, or on all of a shorter one.
    """
    starts = wanted.withColumn("start", F.substring("anchor", 1, 3))
    pieces = F.expr("array_distinct(flatten(transform(sequence(1, length(word)),"
                    " i -> transform(array(1, 2, 3), n -> substr(word, i, n)))))")
    return (
        vocabulary.withColumn("start", F.explode(pieces)).join(starts, "start")
        .filter(F.contains("word", "anchor")).select("word", "anchor")
    )


def _best(matches: DataFrame, *groups: str) -> DataFrame:
    """The first ``results_per_search`` matches of every request, within each of its groups."""
    order = Window.partitionBy("campaign_id", "query", *groups).orderBy(F.desc("score"), F.asc("url"))
    return matches.withColumn("rank", F.row_number().over(order)).filter("rank <= results_per_search")


def search_corpus(corpus: DataFrame, requests: DataFrame) -> DataFrame:
    """Hits for each request: campaign_id, query, rank (1-based), url.

    ``corpus`` has url (unique), title, content, description, likes, comments;
    ``requests`` has campaign_id, query, results_per_search.
    """
    phrases = f"transform(regexp_extract_all(query, '\"([^\"]*)\"', 1), p -> {normalized('p')})"
    words = "flatten(transform(phrases, p -> split(p, ' ')))"
    asked = written(
        requests.select("campaign_id", "query", "results_per_search",
                        F.regexp_extract("query", r"^site:(\S*)", 1).alias("prefix"),
                        F.expr(f"array_remove(array_distinct({phrases}), '')").alias("phrases"))
        .withColumn("anchor", F.expr(f"array_max(transform({words}, w -> struct(length(w) AS size, w AS word))).word"))
    )
    posts = written(corpus.select(
        "url",
        F.regexp_replace(F.regexp_replace("url", r"^[A-Za-z][A-Za-z0-9+.\-]*://", ""), r"^www\.", "").alias("bare_url"),
        F.expr(f"concat_ws(' ', {normalized('title')}, {normalized('content')}, {normalized('description')})").alias("text"),
        (F.coalesce("likes", F.lit(0)) + F.coalesce("comments", F.lit(0))).alias("score"),
    ))

    post_words = posts.select("url", F.explode(F.array_distinct(F.split("text", " "))).alias("word")).filter("word <> ''")
    wanted = asked.filter("anchor IS NOT NULL").select("anchor").distinct()
    found = written(_words_containing(wanted, post_words.select("word").distinct()))
    with_anchor = post_words.join(found, "word").select("url", "anchor").distinct()
    by_phrase = (
        posts.join(with_anchor, "url").join(asked, "anchor")
        .filter(F.startswith("bare_url", "prefix") & F.expr("forall(phrases, p -> contains(text, p))"))
    )

    whole_sections = asked.filter("anchor IS NULL")
    lengths = whole_sections.agg(F.collect_set(F.length("prefix"))).scalar()  # no more than a URL has characters
    by_prefix = (
        posts.withColumn("lengths", lengths)
        .withColumn("prefix", F.explode(F.expr("transform(filter(lengths, n -> n <= length(bare_url)), n -> left(bare_url, n))")))
        .join(whole_sections, "prefix")
    )

    columns = ("campaign_id", "query", "results_per_search", "url", "score")
    matches = by_phrase.select(*columns).unionByName(by_prefix.select(*columns))
    grouped = matches.withColumn("part", F.expr(f"pmod(xxhash64(url), {RANK_GROUPS})"))
    return _best(_best(grouped, "part")).select("campaign_id", "query", F.col("rank").cast("int"), "url")
