"""Tokenizing rules on hand-built posts, odd cases included."""

from pyspark.sql import functions as F

from flockstat.functions.text import (
    clean_text, extract_hashtags, extract_mentions, split_tokens, without_stop_words,
)
from flockstat.plans.posts import token_lists

STOPS = "rt the com @ b don t 7 q and of is".split()

# Made-up posts exercising links, e-mail addresses, hash runs and accents.
POSTS = [
    ("RT @ann: Spark spark #Data ##data http://t.co/Ab1",
     ["@ann", "Spark", "spark", "#Data", "#data"], ["#Data", "#data"], ["@ann"]),
    ("bob@mail.com # @ x#y#z @a_b", ["bob@mail", "#", "x#y#z", "@a"], ["#y#z"], ["@mail", "@a"]),
    ("Don't café 7 42 https://site.org/q", ["caf", "42", "https", "site", "org"], [], []),
    ("#the @@x http://tXco/zz", ["#the", "@@x"], ["#the"], ["@@x"]),
    ("", [], [], []),
    (None, [], [], []),
]


def test_tokens_tags_and_mentions(spark):
    df = spark.createDataFrame([(i, p[0]) for i, p in enumerate(POSTS)], "id int, text string")
    out = (df.withColumn("clean", clean_text("text"))
           .select("id", without_stop_words(split_tokens("clean"), STOPS).alias("words"),
                   extract_hashtags("clean").alias("tags"), extract_mentions("clean").alias("ments"))
           .orderBy("id").collect())
    for row, (_, words, tags, ments) in zip(out, POSTS):
        assert row.words == words
        assert row.tags == tags
        assert row.ments == ments


def test_cleaning_is_idempotent_and_keeps_null(spark):
    df = spark.createDataFrame([("a\nb  ##c é http://t\nco/x1",), (None,)], "text string")
    rows = df.select(clean_text("text").alias("c"), clean_text(clean_text("text")).alias("cc")).collect()
    assert rows[0].c == rows[0].cc
    assert "\n" not in rows[0].c and "##" not in rows[0].c
    assert rows[1].c is None


def test_stop_filter_keeps_case_and_repeats(spark):
    df = spark.createDataFrame([(["The", "cat", "THE", "cat", "Cat"],)], "t array<string>")
    assert df.select(without_stop_words(F.col("t"), ["the"]).alias("k")).first().k == ["cat", "cat", "Cat"]


def test_token_lists_with_a_stop_list_of_any_size(spark):
    posts = spark.createDataFrame([(1, "The cat the Cat cat"), (2, "w7 W8"), (3, ""), (4, None)], "tweet_id long, clean string")
    stops = spark.range(150_000).select(F.concat(F.lit("w"), "id").alias("word")).union(spark.createDataFrame([("the",), ("the",)], "word string"))
    assert {r.tweet_id: r.tokens for r in token_lists(posts, stops).collect()} == {1: ["cat", "Cat", "cat"], 2: [], 3: [], 4: []}
