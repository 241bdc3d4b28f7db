"""Post filters of a campaign: company authorship and the publish date window.

Both are row-local predicates over a post joined with its campaign's
parameters (names, slugs, bounds), so they run in the same stage as the join
that attaches the parameters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions import dates as D
from postlake.functions import text as TX
from postlake.functions.variant import lam
from postlake.operators.discovery import with_term_arrays

NORMALIZE = "lower(trim(regexp_replace(coalesce({x}, ''), r'(?U)\\s+', ' ')))"


def normalized(x: str) -> str:
    """SQL for normalize(x): NULL or '' to '', white space runs to one space, trimmed, lower case."""
    return NORMALIZE.format(x=x)


def company_match(names: str = "names", slugs: str = "slugs") -> Column:
    """True when a post looks authored by one of the companies.

    ``names`` and ``slugs`` are array columns of normalized, non-empty terms.
    A post matches if a name occurs in its normalized author; or, in any
    JSON-LD object, a name occurs in the normalized author name (or string
    author) or a slug in the normalized author url (else sameAs); or a slug
    occurs in the normalized post url; or the normalized content (else
    description) starts with a name.
    """
    def name_in(text: str) -> str:
        return f"exists({names}, {lam(lambda n: f'contains({text}, {n})')})"

    def slug_in(text: str) -> str:
        return f"exists({slugs}, {lam(lambda s: f'contains({text}, {s})')})"

    in_jsonld = lam(lambda a: (
        f"({name_in(normalized(f'{a}.name'))} OR {name_in(normalized(f'{a}.text'))}"
        f" OR {slug_in(normalized(f'{a}.url'))})"
    ))
    opening = normalized("coalesce(nullif(content, ''), description)")
    starts = f"exists({names}, {lam(lambda n: f'startswith({opening}, {n})')})"
    return F.expr(
        f"{name_in(normalized('author'))} OR exists(jsonld_authors, {in_jsonld})"
        f" OR {slug_in(normalized('url'))} OR {starts}"
    )


def company_filter_applies(only_company: str = "only_company", names: str = "names") -> Column:
    """The company test is applied only when the filter is on and there are names."""
    return F.coalesce(F.col(only_company), F.lit(False)) & (F.size(names) > 0)


def company_kept(only_company: str = "only_company", names: str = "names", slugs: str = "slugs") -> Column:
    return ~company_filter_applies(only_company, names) | F.coalesce(company_match(names, slugs), F.lit(False))


def date_kept(date_col: str = "date_published", start: str = "start_date", end: str = "end_date") -> Column:
    """Keep undated and unparseable posts; otherwise the written local date must lie in the bounds."""
    d = F.expr(D.local_date(date_col))
    in_range = (F.col(start).isNull() | (d >= F.col(start))) & (F.col(end).isNull() | (d <= F.col(end)))
    return (
        F.col(date_col).isNull() | (F.col(date_col) == "") | d.isNull() | F.coalesce(in_range, F.lit(False))
    )


def normalized_terms(arr: Column) -> Column:
    """Normalize each term of an array and drop empty ones."""
    return F.filter(F.transform(arr, TX.normalize), lambda t: t != "")


def with_company_params(campaigns: DataFrame, resolved_slugs: DataFrame) -> DataFrame:
    """Per campaign: only_company, names, slugs, start_date, end_date.

    names are the normalized filter companies; slugs the normalized filter
    slugs, or the resolved slugs when none are given.
    """
    base = with_term_arrays(campaigns).join(resolved_slugs, "campaign_id", "left")
    given = normalized_terms(F.col("filter_slug_list"))
    resolved = normalized_terms(F.coalesce(F.col("slugs"), F.array().cast("array<string>")))
    return base.select(
        "campaign_id", "only_company", "start_date", "end_date",
        normalized_terms(F.col("filter_names")).alias("names"),
        F.when(F.size(given) > 0, given).otherwise(resolved).alias("slugs"),
    )


def filter_by_company(posts: DataFrame, names: list[str], slugs: list[str]) -> DataFrame:
    """Posts that pass the company test for fixed name and slug lists (empty names keep everything)."""
    norm = [n for n in (" ".join(x.split()).lower() for x in names) if n]
    snorm = [s for s in (" ".join(x.split()).lower() for x in slugs) if s]
    with_terms = posts.withColumn("names", F.array(*[F.lit(n) for n in norm]).cast("array<string>")).withColumn(
        "slugs", F.array(*[F.lit(s) for s in snorm]).cast("array<string>")
    )
    kept = with_terms.filter(F.lit(not norm) | F.coalesce(company_match(), F.lit(False)))
    return kept.drop("names", "slugs")


def filter_date_range(posts: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Posts whose local publish date lies in [start, end]; undated and unparseable dates are kept."""
    bounded = posts.withColumn("start_date", F.lit(start).cast("date")).withColumn("end_date", F.lit(end).cast("date"))
    return bounded.filter(date_kept()).drop("start_date", "end_date")
