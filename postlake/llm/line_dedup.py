"""Repeated lines across a corpus, also those that differ in one word.

Lines are compared as words separated by single spaces.  Two different lines
match when one word inserted, deleted or replaced turns one into the other and
the longer has at least ``MIN_WORDS`` words, so they agree in four fifths of
their words or more.

Leaving out the word that differs makes such lines equal.  Each line is
therefore indexed under hashed keys of all its versions with one word left out;
lines that share a key are joined and their words compared.  An inserted,
deleted or replaced word leaves the beginning or the end of a line unchanged,
so only lines that share either with another line are indexed.

Everything runs on built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.session import written

MIN_WORDS = 5
BROADCAST_LINES = 500_000  # at most about 40 MB are sent to all executors; tables of more lines are joined by a shuffle

_BLANKS = " \t\r\x0b\x0c"

# A line is marked by its number of words and the XOR of the hashes of all neighbouring words;
# leaving out word i swaps three of these hashes.
_PAIR = "xxhash64(coalesce(get(words, {0}), '\\n'), coalesce(get(words, {1}), '\\n'))"
_MARK = f"aggregate(sequence(0, size(words)), 0L, (mark, i) -> mark ^ {_PAIR.format('i - 1', 'i')})"
_VERSIONS = f"""
    concat(
        array(named_struct('gap', -1, 'version', mark ^ xxhash64(size(words)))),
        if(size(words) >= {{least}},
           transform(words, (word, i) -> named_struct('gap', i, 'version', mark ^ xxhash64(size(words) - 1)
               ^ {_PAIR.format('i - 1', 'i')} ^ {_PAIR.format('i', 'i + 1')} ^ {_PAIR.format('i - 1', 'i + 1')})),
           array()))"""


def _without(words: str, gap: str) -> str:
    """SQL for the words of a line without the one at ``gap`` (-1: all words)."""
    return f"if({gap} < 0, {words}, concat(slice({words}, 1, {gap}), slice({words}, {gap} + 2, size({words}))))"


def _end_keys(line: Column, n: Column) -> Column:
    """Hashes of the first and the last words of a line, one of which any line one word away shares.

    Their number is the largest power of two up to half the line, so both ends
    never overlap and lines of n and n + 1 words mostly take equally many.  A
    line is also cut as one of n - 1 words, since its partner may lack a word.
    """
    keys = []
    for size in (n, n - 1):
        words = F.pow(F.lit(2), F.floor(F.log2(size / 2) + 1e-9)).cast("int")
        keys += [F.xxhash64(words, F.call_function("substring_index", line, F.lit(" "), words)),
                 F.xxhash64(-words, F.call_function("substring_index", line, F.lit(" "), -words))]
    return F.array_distinct(F.array(*keys))


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    """One narrow row per line with words: its place, a 128-bit hash and its end keys."""
    lines = docs.select("doc", "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    lines = lines.withColumn("line", F.btrim("line", F.lit(_BLANKS))).filter("line <> ''")
    # A column of its own, or the words would be counted again at each use.
    lines = lines.withColumn("n", F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1)
    keys = F.when(F.col("n") >= min_words - 1, _end_keys(F.col("line"), F.col("n"))).otherwise(F.array().cast("array<bigint>"))
    return lines.select(F.struct("doc_id", "doc", "line_no").alias("place"), F.unhex(F.md5("line")).alias("line_id"),
                        keys.alias("ends"))


def _sent(table: DataFrame, rows: str = "1") -> DataFrame:
    """The written ``table``, to be broadcast if its rows (each counts as ``rows``) are few, else left to a shuffle."""
    n_rows = table.agg(F.sum(F.expr(rows))).first()[0] or 0
    return F.broadcast(table) if n_rows <= BROADCAST_LINES else table


def _possible_lines(distinct: DataFrame) -> DataFrame:
    """(n, line_id, place) of the distinct lines that share one end with another one; n rises with the place."""
    ends = distinct.select(F.xxhash64("line_id").alias("line_key"), F.explode("ends").alias("end"))
    # Few ends are shared; written first, they are sent to the lines, which stay in place.
    shared = written(ends.groupBy("end").count().filter("count > 1").select("end"))
    keys = written(ends.join(_sent(shared), "end", "left_semi").select("line_key").distinct())
    found = distinct.select("place", "line_id", F.xxhash64("line_id").alias("line_key")).join(_sent(keys), "line_key", "left_semi")
    return written(found.select("line_id", "place").orderBy("place").withColumn("n", F.monotonically_increasing_id()))


def _line_words(docs: DataFrame, found: DataFrame) -> DataFrame:
    """(n, words) of the ``found`` lines, read from their documents; documents that repeat give their lines again."""
    by_doc = written(found.groupBy("place.doc").agg(F.collect_list(F.struct("n", "place.line_no")).alias("wanted")))
    line = F.expr("transform(wanted, w -> struct(w.n, lines[w.line_no] AS line))")
    return (docs.join(_sent(by_doc, "size(wanted)"), "doc").select("wanted", F.split("text", "\n").alias("lines"))
            .select(F.explode(line).alias("w")).select("w.n", F.split(F.btrim("w.line", F.lit(_BLANKS)), " ").alias("words")))


def _near_lines(lines: DataFrame, min_words: int) -> DataFrame:
    """n of those ``lines`` (n, words) that are one word away from one with a smaller n."""
    lines = written(lines)
    versions = written(lines.withColumn("mark", F.expr(_MARK))
                       .select("n", F.explode(F.expr(_VERSIONS.format(least=min_words))).alias("v")).select("n", "v.version", "v.gap"))
    cut = versions.filter("gap >= 0")
    whole = written(versions.filter("gap < 0").select("version", F.col("n").alias("other"), F.col("gap").alias("other_gap")).distinct())
    # Lines that differ only in the word at one gap all match each other, so the earliest stands for all of them.
    earliest = cut.groupBy("version", "gap").agg(F.min("n").alias("other")).withColumn("other_gap", F.col("gap"))
    columns = ["version", "n", "gap", "other", "other_gap"]
    pairs = written(cut.join(earliest, ["version", "gap"]).filter("n > other").select(columns)
                    .union(cut.join(_sent(whole), "version").select(columns)).distinct())

    ids = written(pairs.select("n").union(pairs.select("other")).distinct())
    words = written(lines.join(_sent(ids), "n", "left_semi").dropDuplicates(["n"]))
    equal = F.expr(f"{_without('words', 'gap')} = {_without('other_words', 'other_gap')}")
    checked = written(pairs.join(words, "n").join(words.toDF("other", "other_words"), "other").select(*columns, equal.alias("equal")))
    # Where a key brought different words together, its lines are grouped by the words themselves.
    mixed = checked.filter("NOT equal AND other_gap >= 0").select("version", "gap").distinct()
    mixed = (cut.join(mixed, ["version", "gap"], "left_semi").join(lines, "n")
             .select("n", "gap", F.expr(f"array_join({_without('words', 'gap')}, ' ')").alias("rest")))
    rest = mixed.join(mixed.groupBy("gap", "rest").agg(F.min("n").alias("other")), ["gap", "rest"]).filter("n > other")
    return checked.filter("equal").select(F.greatest("n", "other").alias("n")).union(rest.select("n")).distinct()


def _marked(docs: DataFrame, min_words: int) -> DataFrame:
    """``docs`` (doc, doc_id, text, more) with the numbers of the lines to remove."""
    keyed = docs.select("doc", "doc_id", "text")
    lines = written(_lines(keyed, min_words))
    distinct = written(lines.groupBy("line_id").agg(F.min("place").alias("place"), F.max("ends").alias("ends"), F.count("*").alias("n")))
    found = _possible_lines(distinct)
    near = written(_near_lines(_line_words(keyed, found), min_words))
    near = found.join(_sent(near), "n", "left_semi").select("line_id", F.lit(True).alias("near"))
    first = distinct.filter("n > 1").select("line_id", F.struct("place.doc", "place.line_no").alias("first"))
    lines = lines.select("line_id", F.struct("place.doc", "place.line_no").alias("here"))
    gone = written(lines.join(_sent(written(first.join(near, "line_id", "full"))), "line_id").filter("near OR here <> first")
                   .groupBy("here.doc").agg(F.sort_array(F.collect_set("here.line_no")).alias("gone")))
    # The lines to remove grow with the corpus, so they are never broadcast; hashing them saves a sort of the texts.
    return docs.join(gone.hint("shuffle_hash"), "doc", "left").withColumn("gone", F.coalesce("gone", F.array().cast("array<int>")))


# The lines between each two removed ones, in order; ``lines`` is bound once.
_KEPT = """
    get(transform(array(split(text, '\\n')), lines -> array_join(flatten(transform(array_append(gone, size(lines)), (next, i) ->
        slice(lines, coalesce(get(gone, i - 1), -1) + 2, next - coalesce(get(gone, i - 1), -1) - 1))), '\n')), 0)"""


def _keyed(docs: DataFrame, *more: Column) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.xxhash64("doc_id", text).alias("doc"), "doc_id", text.alias("text"), *more)


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per document with the lines that no earlier line of the corpus repeats.

    Earlier means a smaller doc_id, then a smaller line number; a NULL id comes
    first.  A line goes when an earlier one is equal, or differs in one word
    while the longer of both has ``min_words`` words or more.  White space at
    the ends of a line does not count, and blank lines always stay.  Returns
    doc_id, n_lines, n_removed and text.  NULL text counts as empty.  Rows that
    repeat both id and text count as one document, and each gets its result.
    """
    return _marked(_keyed(docs), min_words).select(
        "doc_id", F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
        F.size("gone").cast("long").alias("n_removed"), F.expr(_KEPT).alias("text"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """The stored documents without lines that repeat an earlier line."""
    return remove_repeated_lines(spark.read.parquet(f"{root}/documents.parquet"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` with repeated lines cut from ``text`` and ``n_chars`` counted anew."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    marked = _marked(_keyed(docs, F.struct(F.lit(0).alias("_"), *others).alias("row")), MIN_WORDS)
    kept = marked.select("doc_id", F.expr(_KEPT).alias("text"), "row.*")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)
