"""Column functions: short numbers, ISO dates, text normalisation, URL slugs and storage keys."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from postlake.functions import dates as D
from postlake.functions import numbers as N
from postlake.functions import text as TX

SHORT_NUMBERS = [
    ("1,234", 1234), ("1.2K", 1200), ("3m", 3000000), ("12.9", 12), ("32.3K", 32299), ("4.1M", 4099999),
    ("1,5K", 15000), ("1.2B", 1), ("1.2 K", 1), ("-5", 5), ("about 40 people", 40), (None, None),
    ("", None), ("n/a", None), ("1.2.3", None), (".", None), (" 7 ", 7), ("1\u00a0234", 1234), ("1 234", 1),
]


@pytest.mark.parametrize("raw,expected", SHORT_NUMBERS)
def test_short_number(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "s string")
    assert df.select(F.expr(N.short_number("s")).alias("v")).first().v == expected


DATES = [
    ("2025-05-11T10:25:12.286Z", "2025-05-11T10:25:12.286000+00:00", datetime(2025, 5, 11, 10, 25, 12, 286000)),
    ("2025-05-11T10:25:12.000Z", "2025-05-11T10:25:12+00:00", datetime(2025, 5, 11, 10, 25, 12)),
    ("2025-05-11", "2025-05-11T00:00:00", datetime(2025, 5, 11)),
    ("2025-5-1", "2025-5-1", None),
    ("not a date", "not a date", None),
    ("2025-05-11T23:30:00-05:00", "2025-05-11T23:30:00-05:00", datetime(2025, 5, 12, 4, 30)),
    ("2025-02-30", "2025-02-30", None),
    ("2025-05-11T10:25+05:30", "2025-05-11T10:25:00+05:30", datetime(2025, 5, 11, 4, 55)),
    ("2025-05-11T10:25:12", "2025-05-11T10:25:12", datetime(2025, 5, 11, 10, 25, 12)),
    ("2025-05-11T10:25:12-00:00", "2025-05-11T10:25:12+00:00", datetime(2025, 5, 11, 10, 25, 12)),
    (None, None, None),
]


@pytest.mark.parametrize("raw,normalized,utc", DATES)
def test_dates(spark, raw, normalized, utc):
    df = spark.createDataFrame([(raw,)], "s string")
    row = df.select(F.expr(D.normalize_date("s")).alias("n"), F.expr(D.utc_time("s")).alias("u")).first()
    assert row.n == normalized
    assert row.u == utc


def test_local_date_uses_own_offset(spark):
    df = spark.createDataFrame([("2025-05-11T23:30:00-05:00",)], "s string")
    assert df.select(F.expr(D.local_date("s")).alias("d")).first().d == date(2025, 5, 11)


@pytest.mark.parametrize("path,slug", [
    ("https://www.social.example.com/company/acme/posts/", "acme"),
    ("https://www.social.example.com/in/pat/", "pat"),
    ("https://www.social.example.com/company/", "company"),
    ("https://www.social.example.com/", None),
    ("https://www.social.example.com/company/acme?trk=x#y", "acme"),
    ("https://www.social.example.com/showcase/a%20b/", "a%20b"),
])
def test_slug_from_url(spark, path, slug):
    df = spark.createDataFrame([(path,)], "url string")
    assert df.select(TX.slug_from_url(F.col("url")).alias("s")).first().s == slug


def test_normalize_and_storage_key(spark):
    df = spark.createDataFrame([("  Acme  \tCorp  ", "https://x.com/a/http://b c")], "a string, u string")
    row = df.select(TX.normalize(F.col("a")).alias("n"), TX.storage_key(F.col("u")).alias("k")).first()
    assert row.n == "acme corp"
    assert row.k == "x.com_a_b c"


def test_term_splitting(spark):
    df = spark.createDataFrame([(" a \r\n\r\nb\rc\n a \n", "x, ,y,")], "lines string, commas string")
    row = df.select(TX.split_lines(F.col("lines")).alias("l"), TX.split_commas(F.col("commas")).alias("c")).first()
    assert row.l == ["a", "b", "c", "a"]
    assert row.c == ["x", "y"]
