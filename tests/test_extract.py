"""Post extraction: edge cases on hand-built pages.

All page content below is made up for the tests.
"""

import json
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from small_store import make_pages
from postlake.operators import extract as X
from postlake.operators import markup as MK
from postlake.sources import tables as T


def page(*scripts, head="", body=""):
    js = "".join(f'<script type="application/ld+json">{s}</script>' for s in scripts)
    return f"<html><head>{head}{js}</head><body>{body}</body></html>"


def posting(**fields):
    return json.dumps({"@type": "SocialMediaPosting", **fields})


def counter(kind, value):
    return {"interactionType": f"http://schema.org/{kind}Action", "userInteractionCount": value}


def parse_one(spark, html, profile="standard", count_reposts=False):
    df = make_pages(spark, [(1, html)])
    return X.parse_posts(X.usable(df), profile=profile, count_reposts=count_reposts).first()


CASES = [
    ("zero counter and no text gives NULL", page(posting(interactionStatistic=[counter("Like", 0)])), "likes", None),
    ("zero counter falls back to page text",
     page(posting(interactionStatistic=[counter("Like", 0)]), body="<span>7 likes</span>"), "likes", 7),
    ("string zero counter is kept", page(posting(interactionStatistic=[counter("Like", "0")]), body="7 likes"),
     "likes", 0),
    ("last like counter wins", page(posting(interactionStatistic=[counter("Like", 5), counter("Like", 9)])),
     "likes", 9),
    ("capitalised word in text is not a count", page("{}", body="12 Likes"), "likes", None),
    ("suffix count in text", page("{}", body="1.2K likes and 3 comments"), "likes", 1200),
    ("no-break space before the word", page("{}", body="5\u00a0comments"), "comments", 5),
    ("author object with url only", page(posting(author={"url": "u"})), "author", "u"),
    ("author list of url-only objects", page(posting(author=[{"url": "u"}])), "author", None),
    ("author list of strings", page(posting(author=["A"])), "author", None),
    ("empty author falls to creator", page(posting(author="", creator={"name": "C"})), "author", "C"),
    ("image of 20 characters is dropped", page("{}", body='<img src="https://a.ex/1234567">'), "images", []),
    ("image of 21 characters is kept", page("{}", body='<img src="https://a.ex/12345678">'), "images",
     ["https://a.ex/12345678"]),
    ("og:image after posting images, deduplicated",
     page(posting(image={"url": "https://i.example/a.jpg"}),
          head='<meta property="og:image" content="https://i.example/a.jpg">'),
     "images", ["https://i.example/a.jpg"]),
    ("date with zero fraction", page(posting(datePublished="2025-05-11T10:25:12.000Z")), "date_published",
     "2025-05-11T10:25:12+00:00"),
    ("upload date when no publish date", page(json.dumps({"@type": "VideoObject", "uploadDate": "2025-05-11"})),
     "date_published", "2025-05-11T00:00:00"),
    ("posting only inside @graph is not found",
     page(json.dumps({"@graph": [{"@type": "SocialMediaPosting", "articleBody": "x"}]})), "content", None),
    ("headline is the content of a video", page(json.dumps({"@type": "VideoObject", "headline": "H"})), "content", "H"),
    ("shared content url", page(posting(sharedContent={"url": "https://s.example/x"})), "shared_url",
     "https://s.example/x"),
    ("og:url before canonical",
     page("{}", head='<link rel="canonical" href="https://c"><meta property="og:url" content="https://o">'),
     "url", "https://o"),
    ("canonical among rel tokens", page("{}", head='<link rel="alternate canonical" href="https://c">'), "url",
     "https://c"),
    ("tags in a title are text", page("{}", head="<title>A <b>B</b> &amp; C</title>"), "title", "A <b>B</b> & C"),
    ("only the first title counts", page("{}", head="<title></title><title>Second</title>"), "title", None),
    ("title tag", page("{}", head="<title>Plain &amp; simple</title>"), "title", "Plain & simple"),
    ("name= meta tags are not used by the standard rules",
     page("{}", head='<meta name="og:title" content="N">'), "title", None),
]


@pytest.mark.parametrize("label,html,column,expected", CASES, ids=[c[0] for c in CASES])
def test_standard_rules(spark, label, html, column, expected):
    assert getattr(parse_one(spark, html), column) == expected


def test_concatenated_scripts_are_recovered(spark):
    html = page('{"@type": "WebSite"} {"@type": "SocialMediaPosting", "articleBody": "B"}', '{"a":1}{broken}')
    row = parse_one(spark, html)
    assert row.content == "B"
    assert row.n_jsonld == 3
    assert row.bad_jsonld is True


def test_top_level_list_is_opened_once(spark):
    html = page(json.dumps([{"@type": "WebSite"}, [{"@type": "SocialMediaPosting"}], posting(articleBody="x")]))
    row = parse_one(spark, html)
    assert row.n_jsonld == 3
    assert row.content is None


def test_extended_rules(spark):
    html = page(posting(author=["A"]), head='<meta name="og:title" content="N"><meta name="description" content="D">')
    std, ext = parse_one(spark, html), parse_one(spark, html, profile="extended")
    assert (std.author, std.description) == (None, None)
    assert (ext.author, ext.description) == ("A", "D")


@pytest.mark.parametrize("tags, title", [
    ('<meta name="og:title" content="N"><meta property="og:title" content="P">', "P"),
    ('<meta property="og:title" content=""><meta property="og:title" content="late"><meta name="og:title" content="N">', "N"),
    ('<meta name="og:title"><meta name="og:title" content="late">', None),
])
def test_property_tags_win_over_name_tags(spark, tags, title):
    assert parse_one(spark, page("{}", head=tags), profile="extended").title == title


def test_reposts_on_request(spark):
    html = page(posting(interactionStatistic=[counter("Like", 3), counter("Share", "1.5K")]))
    assert parse_one(spark, html).reposts is None
    assert parse_one(spark, html, count_reposts=True).reposts == 1500


def test_minimal_rules(spark):
    first = posting(articleBody="A1", headline="H1", interactionStatistic=[counter("Like", "12"), counter("Comment", None)])
    second = json.dumps({"articleBody": "A2", "interactionStatistic": [counter("Share", 4), counter("Like", "1,234"),
                                                                       counter("Comment", 9)]})
    html = page(first, second, head='<meta property="og:url" content="https://o"><link rel="canonical" href="https://c">')
    row = parse_one(spark, html, profile="minimal")
    assert (row.url, row.title, row.content) == ("https://c", "H1", "A2")
    assert (row.likes, row.comments, row.reposts) == (12, 0, 4)


def test_bad_markup_never_fails(spark):
    pages = [(1, "<html><p>unclosed <b>tags <script>var a='</p>';</script> 3 likes"), (2, "\x00\x01<<<>>>&&&"),
             (3, b"\xff\xfe invalid utf8 <title>T</title>"), (4, page("{not json", "[1, 2")), (5, "")]
    rows = {r.page_id: r for r in X.parse_posts(X.usable(make_pages(spark, pages))).collect()}
    assert set(rows) == {1, 2, 3, 4}
    assert rows[1].likes == 3
    assert rows[3].title == "T"


def test_parse_ignores_partitioning(spark, small_root):
    pages = X.usable(T.crawled_pages(spark, small_root))
    a = X.parse_posts(pages).select(*X.POST_COLUMNS).orderBy("page_id").collect()
    b = X.parse_posts(pages.repartition(3, F.rand())).select(*X.POST_COLUMNS).orderBy("page_id").collect()
    assert a == b


def peak_mb(job):
    """The result of ``job`` and the most memory that Python objects took meanwhile."""
    tracemalloc.start()
    try:
        return job(), tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_large_batch_of_pages_is_parsed_in_parts():
    pages = [page(posting(articleBody=f"{i} " + "x" * 400_000)).encode() for i in range(60)] + [b"", None]
    batch = pa.record_batch({"page_id": pa.array(range(62)), "raw_html": pa.array(pages, pa.binary())})
    parsed, mb = peak_mb(lambda: list(MK._scan_batches("raw_html", "doc")([batch])))
    rows = pa.Table.from_batches(parsed).to_pylist()
    assert [r["page_id"] for r in rows] == list(range(62))
    assert [r["doc"] for r in rows] == [MK.scan_page((p or b"").decode()) for p in pages]
    assert mb < 16


def test_large_batch_of_json_is_decoded_in_parts():
    texts = [json.dumps({"n": i, "text": "x" * 400_000}) for i in range(60)] + [None, "", "{} {}", "7"]
    found, mb = peak_mb(lambda: MK._single_json(pa.array(texts)))
    assert found.to_pylist() == texts[:60] + [None, None, None, "7"]
    assert mb < 16
    assert MK._single_json(pa.array([], pa.string())).to_pylist() == []


def test_clean_json_of_a_large_batch_is_never_held_whole():
    texts = pa.array([json.dumps({"n": i, "text": "x" * 400_000}) for i in range(60)] + [None, "{} {}"])
    idle, most, found = pa.total_allocated_bytes(), 0, []
    for part in MK._single_json_batches(iter([texts, texts[:0], texts[59:]])):
        most = max(most, pa.total_allocated_bytes() - idle)
        found += part.to_pylist()
    assert found == texts.to_pylist()[:60] + [None, None] + [texts[59].as_py(), None, None]
    assert most < 4e6
