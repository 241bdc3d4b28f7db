"""Text helpers: normalisation for matching, term lists, storage keys, URL paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing Unicode white space.
EDGE_SPACE = r"(?U)^\s+|\s+$"

# Substrings that mark a URL as a post on the site.
POST_PATH_MARKERS = ("/posts/", "/feed/update/", "/activity:", "/activity/")


def normalize(c: Column) -> Column:
    """NULL or '' to ''; white space runs to one space; trimmed; lower case."""
    return F.lower(F.trim(F.regexp_replace(F.coalesce(c, F.lit("")), r"(?U)\s+", " ")))


def strip(c: Column) -> Column:
    """Remove Unicode white space at both ends."""
    return F.regexp_replace(c, EDGE_SPACE, "")


def split_lines(c: Column) -> Column:
    """Pieces of a line list (CR LF, LF or CR), trimmed, blanks dropped, in order."""
    return F.filter(F.transform(F.split(c, "\r\n|\n|\r"), strip), lambda t: t != "")


def split_commas(c: Column) -> Column:
    """Pieces of a comma list, trimmed, blanks dropped, in order."""
    return F.filter(F.transform(F.split(c, ","), strip), lambda t: t != "")


def storage_key(c: Column) -> Column:
    """Every 'https://' and 'http://' removed and every '/' turned into '_'."""
    return F.translate(F.replace(F.replace(c, F.lit("https://"), F.lit("")), F.lit("http://"), F.lit("")), "/", "_")


def hashtags(text: Column) -> Column:
    """The different hashtags of a text, lower-cased, without '#'.

    A tag is a run of letters, combining marks, digits and underscores with a
    letter in it.  '#' opens none after a letter, digit, underscore or '&'.
    """
    runs = F.regexp_extract_all(text, F.lit(r"(?<![\p{L}\p{Nd}_&])#([\p{L}\p{M}\p{Nd}_]+)"), F.lit(1))
    return F.array_distinct(F.transform(F.filter(runs, lambda r: r.rlike(r"\p{L}")), F.lower))


def is_post_url(url: Column, site: str | Column) -> Column:
    """Contains the site and one of the post path markers, case-sensitively."""
    marker = None
    for m in POST_PATH_MARKERS:
        hit = url.contains(m)
        marker = hit if marker is None else marker | hit
    return url.contains(site) & marker


def url_path(url: Column) -> Column:
    """The path of a URL: after an optional scheme and '//host', up to '?' or '#'."""
    no_scheme = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.\-]*:", "")
    no_host = F.regexp_replace(no_scheme, r"^//[^/?#]*", "")
    return F.regexp_extract(no_host, r"^([^?#]*)", 1)


def slug_from_url(url: Column) -> Column:
    """The path segment after the first 'company' segment, else the last segment, else NULL."""
    segs = F.filter(F.split(url_path(url), "/"), lambda s: s != "")
    at = F.array_position(segs, "company")
    after = F.try_element_at(segs, (at + 1).cast("int"))
    last = F.try_element_at(segs, F.lit(-1))
    return F.when(F.size(segs) == 0, F.lit(None).cast("string")).when(
        (at > 0) & (at < F.size(segs)), after
    ).otherwise(last)
