"""A small store of tables written by hand.  All people, companies and texts are made up for the tests."""

import json
from datetime import date, datetime

from postlake.sources.tables import CRAWLED_PAGES, SCHEMAS

SITE = "https://social.example.com"


def posting(**fields):
    return '<script type="application/ld+json">' + json.dumps({"@type": "SocialMediaPosting", **fields}) + "</script>"


def counters(likes, comments):
    return [{"@type": "InteractionCounter", "interactionType": f"http://schema.org/{kind}Action", "userInteractionCount": n}
            for kind, n in (("Like", likes), ("Comment", comments))]


PAGES = [
    # page_id, fetched_url, source_file, status, day of fetch, body
    (1, f"{SITE}/posts/ann_expo-activity-71-aa", None, 200, 1,
     posting(headline="Old", articleBody="Spring expo opens", author={"name": "Ann Lee"}, datePublished="2025-05-11", interactionStatistic=counters(1, 1))),
    (2, f"{SITE}/posts/ann_expo-activity-71-aa?utm_source=share", None, 200, 3,
     posting(headline="Great day \ud83d", articleBody="Spring expo  opens", author={"name": "Ann Lee", "url": f"{SITE}/in/ann"},
             datePublished="2025-05-11T10:00:00+05:30", interactionStatistic=counters("1,234", 5))),
    (3, f"{SITE}/feed/update/urn:sx:activity:71/", None, 200, 2,
     "<title>Feed <b>view</b></title><p>12 likes</p><p>3 comments</p>"),
    (4, f"{SITE}/posts/quill-activity-72-bb", None, 200, 1,
     '<script type="application/ld+json">{"@type": "SocialMediaPosting", "articleBody": "展会开幕", "author": "Quill Works",'
     ' "datePublished": "2025-01-02"} {"@type": "WebSite"}</script><meta property="og:title" content="Quill � news">'),
    (5, f"{SITE}/posts/deep-activity-73-cc", None, 200, 1,
     '<script type="application/ld+json">' + '{"a":[' * 30000 + "NaN" + "]}" * 30000 + '</script><meta property="og:title" content="Deep">'),
    (6, f"{SITE}/posts/gone-activity-74-dd", None, 404, 1, "missing"),
    (7, None, "Saved.HTML", None, 1, b"<title>Saved \xff\xef\xbf\xbd page</title>"),
]

CAMPAIGNS = [
    # campaign_id, mode, event_keywords, companies, post_urls, only_company, filter_companies, start, end
    (1, "Keyword run", "expo", None, None, True, "Ann", date(2025, 5, 1), None),
    (2, "Specific post URLs", None, None, f"{SITE}/posts/quill-activity-72-bb\n{SITE}/posts/gone-activity-74-dd", True, "Quill", None, None),
]

SEARCHES = [
    # An event and a company search for posts of Quill Works.
    (3, "Event search", "expo\n\n expo", "Quill Works", None, True, "Quill Works", None, date(2025, 3, 1)),
    (4, "Company search", "expo", "Quill Works", None, True, "Quill Works", date(2025, 1, 3), None),
]
ANSWERS = [
    # query, links of its response; later rows are later responses
    ('site:social.example.com/company "Quill Works"', [f"{SITE}/company/quill-works/about", "https://other.example/company/no"]),
    ('site:social.example.com/posts "expo"', [f"{SITE}/posts/old"]),
    ('site:social.example.com/posts "expo"', [f"{SITE}/posts/quill-activity-72-bb", "https://other.example/x", f"{SITE}/posts/gone-activity-74-dd"]),
    ('site:social.example.com/posts "Quill Works"', [f"{SITE}/posts/quill-activity-72-bb"]),
]


RECORD_FILES = [("a.json", datetime(2025, 1, 1), '{"url": "u", "likes": 3}'), ("b.json", datetime(2025, 1, 1), '{"url": "u"} {}')]


def write_store(spark, root, campaigns=CAMPAIGNS, answers=(), stored_pages=PAGES, record_files=RECORD_FILES):
    """Write all tables below ``root`` and return it as text."""
    pages = [(i, url, file, status, datetime(2025, 6, day), datetime(2025, 6, day), body if isinstance(body, bytes) else body.encode())
             for i, url, file, status, day, body in stored_pages]
    found = {"organic_results": [{"link": f"{SITE}/posts/ann_expo-activity-71-aa?utm_source=share"},
                                 {"link": f"{SITE}/posts/quill-activity-72-bb"}]}
    bodies = [None, json.dumps(found) + " junk", '{"organic_results": [], "organic_results": [{"link": "x"}]}', json.dumps(found)]
    responses = [(query, json.dumps({"organic_results": [{"link": link} for link in links]})) for query, links in answers] or [
        ('site:social.example.com/posts "expo"', body) for body in bodies]
    tables = {
        "crawled_pages": pages,
        "campaigns": [(i, mode, "social.example.com", words, names, urls, only, wanted, None, start, end, 8, datetime(2025, 1, 1))
                      for i, mode, words, names, urls, only, wanted, start, end in campaigns],
        "search_responses": [(i, None, query, datetime(2025, 6, 1 + i), body) for i, (query, body) in enumerate(responses)],
        "master_posts": [(f"{SITE}/posts/old",) + ("Old title", "Bo", "text", 1, 2, None, "[]") + (None,) * 6],
        "record_files": record_files,
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def make_pages(spark, pages):
    """Build a crawled_pages table from (page_id, html, extra) tuples; html may be str, bytes or None."""
    rows = []
    for i, item in enumerate(pages):
        page_id, html = item[0], item[1]
        extra = item[2] if len(item) > 2 else {}
        body = html.encode("utf-8") if isinstance(html, str) else html
        rows.append((
            page_id, extra.get("fetched_url", f"https://social.example.com/posts/p-{page_id}"),
            extra.get("source_file"), extra.get("status", 200),
            extra.get("fetched_at", datetime(2025, 1, 1, 0, 0, i)),
            extra.get("stored_at", datetime(2025, 1, 1, 0, 0, i)), body,
        ))
    return spark.createDataFrame(rows, CRAWLED_PAGES)
