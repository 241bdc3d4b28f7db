"""Comments, commenters and hashtags of hand-written pages.  All people and texts are made up for the tests."""

import pytest
from small_store import SITE, counters, posting, write_store

from postlake.plans import jobs


def comment(text, author, likes=None, **more):
    return {"@type": "Comment", "text": text, "author": author, **({"interactionStatistic": counters(likes, 99)} if likes is not None else {}), **more}


ANN, BO = {"name": "Ann  Lee"}, {"name": "Bo"}
PAGES = [
    # The older fetch of post 81 has a comment that the newer one lacks.
    (1, f"{SITE}/posts/x-activity-81-a", None, 200, 1, posting(articleBody="#Old tag", author="Acme", comment=[comment("gone", BO)])),
    (2, f"{SITE}/feed/update/urn:sx:activity:81/", None, 200, 2, posting(
        articleBody="#Expo #expo <p>#Näxt_1</p> #2025 page#top &#x27; ##Two a_#no", author="Acme Corp", interactionStatistic=counters(10, 4), comment=[
            comment(" Nice!\n", ANN, 3, datePublished="2025-05-11T10:00:00Z", comment=[comment("reply", BO)]),
            "not an object", None,
            comment("", " ann LEE ", "1.2K", uploadDate="soon"),
            comment(["a", 1], {"url": f"{SITE}/in/cy"}),
            comment("Nice!", None, interactionCount=5),
        ])),
    (3, f"{SITE}/posts/y-activity-82-b", None, 200, 1, posting(articleBody="Again #EXPO", author=" acme  corp", comment=comment("lone", BO, 0))),
    (4, f"{SITE}/posts/z-activity-83-c", None, 200, 1, posting(headline="#headline only", author="Dee", comment=[comment("hi", ANN, 1)])),
    (5, f"{SITE}/posts/no-id", None, 200, 1, posting(articleBody="#expo", comment=[comment("unseen", ANN)])),
    (6, f"{SITE}/posts/q-activity-84-d", None, 200, 1, posting(articleBody="none", comment="text")),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_store(spark, tmp_path_factory.mktemp("audience") / "tables", stored_pages=PAGES)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_comments_follow_the_rules_for_posts(spark, root):
    assert rows(jobs.post_comments(spark, root)) == [
        ("81", 0, 2, "Ann  Lee", " Nice!\n", "2025-05-11T10:00:00+00:00", 3),
        ("81", 3, 2, " ann LEE ", None, "soon", 1200),
        ("81", 4, 2, f"{SITE}/in/cy", '["a",1]', None, 0),
        ("81", 5, 2, None, "Nice!", None, 0),
        ("82", 0, 3, "Bo", "lone", None, 0),
        ("83", 0, 4, "Ann  Lee", "hi", None, 1),
    ]


def test_commenters_are_known_by_name(spark, root):
    assert rows(jobs.commenter_activity(spark, root)) == [
        ("ann lee", 3, 2, 2, 1204), ("bo", 1, 1, 1, 0), (f"{SITE}/in/cy", 1, 1, 1, 0)]


def test_a_post_counts_once_per_hashtag(spark, root):
    assert rows(jobs.hashtag_engagement(spark, root)) == [
        ("expo", 2, 10, 4, 14), ("headline", 1, 0, 0, 0), ("näxt_1", 1, 10, 4, 14), ("two", 1, 10, 4, 14)]
