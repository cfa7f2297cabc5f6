"""Co-occurrence on hand-built posts: counts, marginals, stripes, invariants."""

import re

from flockstat.functions.text import clean_text, split_tokens, without_stop_words

STOPS = "rt the com @ b don t 7 q and of is #".split()


def _lists(spark, texts, parts=1):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "tweet_id long, text string")
    df = df.repartition(parts, "tweet_id")
    return df.select("tweet_id", without_stop_words(split_tokens(clean_text("text")), STOPS).alias("tokens"))


def test_stop_lists_of_any_length(spark):
    from flockstat.plans.posts import token_lists_in_place

    posts = spark.createDataFrame([(1, "The cat and THE dog"), (2, None), (3, "and")], "tweet_id long, clean string")
    stops = spark.createDataFrame([("the",), ("and",), ("and",), (None,)], "word string")
    for most in (1, 2):
        assert sorted(map(tuple, token_lists_in_place(posts, stops, most).collect())) == [(1, ["cat", "dog"]), (2, []), (3, [])]
