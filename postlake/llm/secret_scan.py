"""Secrets in texts: known forms, and strings too random to be words.

Known forms are assignments to names such as ``password``, access keys and long
hexadecimal strings.  Beyond these, every long enough string of one character
class is measured by the Shannon entropy of a window that slides over it.  The
counts of the window's characters and the entropy sum are carried from one
position to the next and changed by the character that leaves and the one that
enters.  The part covered by windows above the class's threshold is reported,
unless the string is on the allow-list.  Placeholders are cut out first, and what
stands before and after them is measured by itself.

Everything runs on built-in column functions.  Positions count code points.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


class Known(NamedTuple):
    """A known form: its pattern, and the least length of the match or of one of its groups."""

    kind: str
    pattern: str
    group: int
    least: int


class Charset(NamedTuple):
    """A character class: which strings to measure, over how wide a window, and the bits that give a secret away."""

    kind: str
    pattern: str
    alphabet: str
    window: int
    bits: float


KNOWN = (
    Known("assign", ASSIGNMENT, 2, 6),
    Known("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Known("hex", r"[0-9a-f]{24,}", 0, 24),
)
CHARSETS = (
    Charset("hex_entropy", r"(?<![A-Za-z0-9])[0-9A-Fa-f]{20,}+(?![A-Za-z0-9])", "0123456789abcdefABCDEF", 20, 3.0),
    Charset("base64_entropy", r"[A-Za-z0-9+/_=-]{24,}",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", 24, 3.95),
)
#: Harmless strings: numbers, and words and names joined by signs.
ALLOWED = (
    r"^[0-9]+$",
    r"^[+/_=-]*([A-Z]?[a-z]+|[A-Z]+|[0-9]{1,4})([+/_=-]+([A-Z]?[a-z]+|[A-Z]+|[0-9]{1,4}))*[+/_=-]*$",
)
#: Placeholders: sample keys of 40 characters that end in EXAMPLEKEY, and letters and digits between signs that hold a filler.
PLACEHOLDER = (r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{29}[A-Za-z0-9+]EXAMPLEKEY(?![A-Za-z0-9+/])"
               r"|(?<![A-Za-z0-9])[A-Za-z0-9]*?(?i:example|placeholder|x{8}|0{8})[A-Za-z0-9]*")


def _quoted(pattern: str) -> str:
    """``pattern`` as a SQL string literal."""
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _with_places(df: DataFrame, name: str, pattern: str) -> DataFrame:
    """Add the column ``name``: (start, end, value) of every match of ``pattern`` in ``text``.

    The text between the matches gives their places.
    """
    sql = _quoted(pattern)
    found, between = f"{name}_found", f"{name}_between"
    df = df.withColumn(found, F.expr(f"regexp_extract_all(text, {sql}, 0)"))
    df = df.withColumn(between, F.expr(f"if(size({found}) = 0, array(), split(text, {sql}, -1))"))
    length = "aggregate({0}, 0L, (n, part) -> n + length(part))"
    start = f"{length.format('slice(s.between, 1, i + 1)')} + {length.format('slice(s.found, 1, i)')}"
    # Passing both lists through a lambda keeps the optimizer from matching the text again for each match.
    places = (f"transform(array(struct({found} AS found, {between} AS between)), s -> transform(s.found, (value, i) -> "
              f"struct({start} AS start, length(value) AS size, value)))[0]")
    places = f"transform({places}, m -> struct(m.start AS start, m.start + m.size AS end, m.value AS value))"
    return df.withColumn(name, F.expr(places)).drop(found, between)


def _between_placeholders(strings: str, least: int) -> str:
    """SQL for the (start, value) pieces of ``least`` characters or more that placeholders leave of each of the ``strings``."""
    sql = _quoted(PLACEHOLDER)
    length = "aggregate(slice({0}, 1, i), 0L, (n, part) -> n + length(part))"
    start = f"s.start + {length.format('s.between')} + {length.format('s.found')}"
    pieces = f"transform(s.between, (value, i) -> if(length(value) >= {least}, struct({start} AS start, value), NULL))"
    cut = f"struct(m.start, split(m.value, {sql}, -1) AS between, regexp_extract_all(m.value, {sql}, 0) AS found)"
    return f"filter(flatten(transform(transform({strings}, m -> {cut}), s -> {pieces})), m -> m IS NOT NULL)"


def _hot_part(charset: Charset) -> str:
    """SQL for the (first, last) window ends, from 1, at which the characters ``m.chars`` are above the threshold.

    With counts c the entropy of a window of w characters is log2(w) - sum(c log2 c) / w.
    """
    w, alphabet = charset.window, _quoted(charset.alphabet)
    term = "({0} * log2(greatest({0}, 1)))"
    entering = f"instr({alphabet}, m.chars[i - 1])"
    leaving = f"if(i > {w}, instr({alphabet}, m.chars[i - {w} - 1]), 0)"
    into = "element_at(s.counts, s.entering)"
    out = "element_at(s.counts, greatest(s.leaving, 1))"
    # One position is taken in two steps: find the characters that change, then change counts and sum.
    step = f"""
        transform(array(struct(state.counts, state.total, state.first, state.last, {entering} AS entering, {leaving} AS leaving)), s ->
            if(s.entering = s.leaving, struct(s.counts, s.total, s.first, s.last),
               struct(transform(s.counts, (c, k) -> c + if(k + 1 = s.entering, 1, 0) - if(k + 1 = s.leaving, 1, 0)) AS counts,
                      s.total + {term.format(f'({into} + 1)')} - {term.format(into)}
                          - if(s.leaving = 0, 0D, {term.format(out)}
                                                  - {term.format(f'({out} - 1)')}) AS total,
                      s.first, s.last)))[0]"""
    marked = f"""
        transform(array({step}), s -> if(i >= {w} AND log2({w}) - s.total / {w} >= {charset.bits},
            struct(s.counts, s.total, if(s.first = 0, i, s.first) AS first, i AS last), s))[0]"""
    start = f"struct(array_repeat(0, {len(charset.alphabet)}) AS counts, 0D AS total, 0 AS first, 0 AS last)"
    return f"aggregate(sequence(1, size(m.chars)), {start}, (state, i) -> {marked}, s -> struct(s.first AS first, s.last AS last))"


def find_secrets(docs: DataFrame, charsets: tuple[Charset, ...] = CHARSETS, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """(doc_id, known, random) for every row of ``docs``.

    ``known`` lists the spans (start, rank, end, kind) of known forms and
    ``random`` those of strings with high entropy; both are sorted by start,
    and the end is exclusive.  The allow-list applies to ``random`` alone.
    NULL and empty texts have no spans; repeated rows are each scanned, a NULL
    id stays NULL, and other columns are left out.
    """
    df = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known, random = [], []
    for rank, form in enumerate(KNOWN):
        df = _with_places(df, form.kind, form.pattern)
        value = f"regexp_extract(m.value, {_quoted(form.pattern)}, {form.group})" if form.group else "m.value"
        known.append(f"transform(filter({form.kind}, m -> length({value}) >= {form.least}), "
                     f"m -> struct(m.start AS start, {rank} AS rank, m.end AS end, '{form.kind}' AS kind))")
    for rank, charset in enumerate(charsets, len(KNOWN)):
        df = _with_places(df, charset.kind, charset.pattern)
        harmless = " OR ".join(f"m.value RLIKE {_quoted(p)}" for p in allowed) or "false"
        pieces = _between_placeholders(charset.kind, charset.window)
        strings = f"transform(filter({pieces}, m -> NOT ({harmless})), m -> struct(m.start AS start, regexp_extract_all(m.value, '.', 0) AS chars))"
        parts = f"transform({strings}, m -> struct(m.start AS start, {_hot_part(charset)} AS hot))"
        random.append(f"transform(filter({parts}, m -> m.hot.last > 0), m -> struct(m.start + m.hot.first - {charset.window} AS start, "
                      f"{rank} AS rank, m.start + m.hot.last AS end, '{charset.kind}' AS kind))")
    none = "cast(array() AS array<struct<start: bigint, rank: int, end: bigint, kind: string>>)"
    return df.select("doc_id", F.expr(f"array_sort(concat({', '.join(known)}))").alias("known"),
                     F.expr(f"array_sort(concat({', '.join([*random, none])}))").alias("random"))


def _listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every stored document: counts and a digest of known forms, and all spans."""
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet"))
    counts = [F.expr(f"cast(size(filter(known, s -> s.kind = '{form.kind}')) AS long) AS n_{form.kind}") for form in KNOWN]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("known")), 256).alias("base_sha256"),
                        _listed(F.array_sort(F.concat("known", "random"))).alias("spans"))
