"""Jobs over the post feed: cleaning, tokens, tags and their counts.

Every job starts from the first delivery of each post (``read_posts``), so
redelivered copies never count twice.  Token jobs drop the stop words of scope
``all``; hashtag and mention jobs use no stop list.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockstat.functions.text import (
    clean_text, extract_hashtags, extract_mentions, lower_ascii,
    split_tokens, without_stop_words,
)
from flockstat.operators.frequency import (
    by_frequency, count_occurrences, explode_values, heavy_hitters_by_scalar, top_k, top_k_per_group,
)
from flockstat.session import materialize
from flockstat.sources.sinks import count_lines, sorted_count_lines, write_outputs
from flockstat.sources.tables import read_posts, read_table


def cleaned_posts(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """First deliveries with a ``clean`` column; ``columns`` besides tweet_id and text."""
    cols = sorted(set(columns or []) | {"text"})
    return read_posts(spark, tables_dir, cols).withColumn("clean", clean_text("text"))


def meaningful_tokens(posts: DataFrame, stop_words: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per token of ``clean`` that ``stop_words.word`` doesn't list, with ``keep`` columns.

    Tokens are exploded first; an anti-join with the stop list then drops its
    words, so the list may have any size and is broadcast only while small.
    """
    tokens = explode_values(posts, split_tokens("clean"), "token", keep)
    return tokens.join(stop_words.select("word"), F.lower("token") == F.col("word"), "left_anti")


def token_lists(posts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``(tweet_id, tokens)``: each post's tokens that ``stop_words.word`` doesn't list, in text order.

    Posts without such tokens have an empty list.
    """
    tokens = posts.select("tweet_id", F.posexplode_outer(split_tokens("clean")).alias("place", "token"))
    listed = tokens.join(stop_words.select("word").distinct(), F.lower("token") == F.col("word"), "left")
    kept = F.when(F.col("token").isNotNull() & F.col("word").isNull(), F.struct("place", "token"))
    return listed.groupBy("tweet_id").agg(F.array_sort(F.collect_list(kept))["token"].alias("tokens"))


def token_lists_in_place(posts: DataFrame, stop_words: DataFrame, most: int = 10_000) -> DataFrame:
    """``token_lists`` without a row per token: each post's tokens are picked where its text is.

    A stop list of more than ``most`` words is joined to the tokens instead.
    """
    stops = [row.word for row in stop_words.select("word").where("word is not null").distinct().limit(most + 1).collect()]
    if len(stops) > most:
        return token_lists(posts, stop_words)
    return posts.select("tweet_id", without_stop_words(split_tokens("clean"), stops).alias("tokens"))


def token_occurrences(spark: SparkSession, tables_dir: str, keep: list[str] | None = None) -> DataFrame:
    """One row per non-stop token occurrence (column ``token``) with ``keep`` columns."""
    stops = read_table(spark, tables_dir, "stop_words").where("scope = 'all'")
    return meaningful_tokens(cleaned_posts(spark, tables_dir, keep), stops, keep)


def tag_occurrences(spark: SparkSession, tables_dir: str, kind: str, keep: list[str] | None = None,
                    name: str = "token") -> DataFrame:
    """One row per hashtag (``kind='hashtags'``) or mention occurrence."""
    extract = {"hashtags": extract_hashtags, "mentions": extract_mentions}[kind]
    posts = cleaned_posts(spark, tables_dir, keep)
    return explode_values(posts, extract("clean"), name, keep)


# ---------------------------------------------------------------- per post

def normalize_post_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's cleaned text (null text stays null)."""
    return cleaned_posts(spark, tables_dir).select("tweet_id", "clean")


def tokenize_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's non-stop tokens in text order, case and repeats kept."""
    stops = read_table(spark, tables_dir, "stop_words").where("scope = 'all'")
    return token_lists(cleaned_posts(spark, tables_dir), stops)


def post_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's hashtags in order (empty when none or text is null)."""
    posts = cleaned_posts(spark, tables_dir)
    return posts.select("tweet_id", extract_hashtags("clean").alias("hashtags"))


def post_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's mentions in order (empty when none or text is null)."""
    posts = cleaned_posts(spark, tables_dir)
    return posts.select("tweet_id", extract_mentions("clean").alias("mentions"))


# ---------------------------------------------------------------- counts

def _written(counts: DataFrame, output_dir: str | None, lines: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``counts``; with ``output_dir`` they are stored and their lines replace the output there."""
    if output_dir is None:
        return counts
    counts = materialize(counts, "counts")
    write_outputs({"": lines(counts)}, output_dir)
    return counts


def word_counts(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Occurrences of every non-stop token, hashtags and mentions included.

    With ``output_dir``, here and in the next two jobs, ``token<TAB>n`` lines
    replace the output there.
    """
    return _written(count_occurrences(token_occurrences(spark, tables_dir)), output_dir, count_lines)


def hashtag_counts(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Occurrences of every hashtag."""
    return _written(count_occurrences(tag_occurrences(spark, tables_dir, "hashtags")), output_dir, count_lines)


def mention_counts(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Occurrences of every mention."""
    return _written(count_occurrences(tag_occurrences(spark, tables_dir, "mentions")), output_dir, count_lines)


def words_by_frequency(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Non-stop tokens as (n, token), least frequent first.

    With ``output_dir``, here and in the next two jobs, ``n<TAB>token`` lines
    in this order replace the output there.
    """
    return by_frequency(_written(word_counts(spark, tables_dir), output_dir, sorted_count_lines))


def hashtags_by_frequency(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Hashtags as (n, token), least frequent first."""
    return by_frequency(_written(hashtag_counts(spark, tables_dir), output_dir, sorted_count_lines))


def mentions_by_frequency(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Mentions as (n, token), least frequent first."""
    return by_frequency(_written(mention_counts(spark, tables_dir), output_dir, sorted_count_lines))


def token_frequency_reports(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Word, hashtag and mention counts stacked, tagged by ``report``.

    With ``output_dir`` it also writes the six outputs of ``write_token_reports``.
    """
    return _reported(token_reports(read_posts(spark, tables_dir, ["text"]), read_table(spark, tables_dir, "stop_words")), output_dir)


def _reported(counts: DataFrame, output_dir: str | None) -> DataFrame:
    if output_dir is not None:
        counts = materialize(counts, "token-reports")
        write_token_reports(counts, output_dir)
    return counts


def text_folder_token_reports(spark: SparkSession, folder: str, stop_words: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Word, hashtag and mention counts of a folder of text files with one post per line.

    Equal lines are separate posts.  ``stop_words`` has the columns ``word``
    and ``scope``.  With ``output_dir`` it also writes the six outputs of
    ``write_token_reports``.
    """
    return _reported(token_reports(spark.read.text(folder).withColumnRenamed("value", "text"), stop_words), output_dir)


def token_reports(posts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``(report, token, n)`` over the ``text`` of any posts.

    One scan feeds all three counts: each post yields its tokens, hashtags
    and mentions as one array of (report, token) entries, and a single
    aggregation counts them.
    """
    stops = stop_words.where("scope = 'all'").select("word")
    posts = posts.select(clean_text("text").alias("clean"))

    def tagged(arr, report):
        return F.transform(arr, lambda t: F.struct(F.lit(report).alias("report"), t.alias("token")))

    entries = F.concat(
        tagged(split_tokens("clean"), "words"),
        tagged(extract_hashtags("clean"), "hashtags"),
        tagged(extract_mentions("clean"), "mentions"),
    )
    occ = posts.select(F.explode(entries).alias("e")).select("e.report", "e.token")
    occ = occ.join(stops, (F.col("report") == "words") & (F.lower("token") == F.col("word")), "left_anti")
    return count_occurrences(occ, ["report", "token"])


def top_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent non-stop tokens, ranked (ties by token)."""
    return top_k(word_counts(spark, tables_dir), k, "token")


def word_counts_by_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-stop token occurrences per post language tag (null is a group)."""
    return count_occurrences(token_occurrences(spark, tables_dir, ["lang"]), ["lang", "token"])


def user_hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtag occurrences per author.

    One automated account writes a tenth of the feed; the partial aggregation
    before the shuffle folds its rows into one per (hashtag, partition).
    """
    occ = tag_occurrences(spark, tables_dir, "hashtags", ["user_id"], name="hashtag")
    return count_occurrences(occ, ["user_id", "hashtag"])


def hashtag_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hashtag: distinct authors and occurrences.

    Counted in two aggregations — (hashtag, user) first, then hashtag — so
    that no task ever holds a hashtag's set of users.
    """
    per_user = user_hashtag_counts(spark, tables_dir)
    return per_user.groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("users"), F.sum("n").cast("bigint").alias("n"))


def approx_hashtag_users(spark: SparkSession, tables_dir: str, precision: int = 14) -> DataFrame:
    """Per hashtag, an estimate of its distinct authors from a HyperLogLog sketch.

    A sketch of 2**precision registers has a relative error of about
    1.04 / 2**(precision / 2), 0.8 % by default.  It grows with the authors
    it has seen, so the many rare hashtags stay small.
    """
    occ = tag_occurrences(spark, tables_dir, "hashtags", ["user_id"], name="hashtag")
    return occ.groupBy("hashtag").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(precision))).cast("bigint").alias("users_est"))


def approx_distinct_words(spark: SparkSession, tables_dir: str, rsd: float = 0.005) -> DataFrame:
    """A HyperLogLog++ estimate of the number of distinct non-stop tokens."""
    occ = token_occurrences(spark, tables_dir)
    return occ.agg(F.approx_count_distinct("token", rsd).cast("bigint").alias("words_est"))


def approx_top_hashtags(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Hashtags holding at least ``share`` of all hashtag occurrences."""
    counts = hashtag_counts(spark, tables_dir).withColumnRenamed("token", "hashtag")
    return heavy_hitters_by_scalar(counts, ["hashtag"], share)


def daily_hashtag_rankings(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top k hashtags of each UTC day of posting, by occurrences."""
    occ = tag_occurrences(spark, tables_dir, "hashtags", ["created_at"], name="hashtag")
    occ = occ.select(utc_date("created_at").alias("day"), "hashtag")
    counts = count_occurrences(occ, ["day", "hashtag"])
    ranked = top_k_per_group(counts, ["day"], [F.col("n").desc(), F.col("hashtag").asc()], k)
    return ranked.select("day", "rank", "hashtag", "n")


def utc_date(ts) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


# ---------------------------------------------------------------- accounts

def screen_name_index(users: DataFrame) -> DataFrame:
    """``(name_key, user_id)`` for names held by exactly one account, ignoring ASCII case."""
    keyed = users.select(lower_ascii("screen_name").alias("name_key"), "user_id")
    return (keyed.groupBy("name_key")
            .agg(F.count(F.lit(1)).alias("_holders"), F.min("user_id").alias("user_id"))
            .where(F.col("_holders") == 1).select("name_key", "user_id"))


def _resolve(mention_counts_df: DataFrame, users: DataFrame) -> DataFrame:
    """Attach the mentioned account to pre-aggregated mention counts.

    Mentions are counted before the join, so the join sees one row per
    distinct mention (and author), not one per occurrence.
    """
    key = lower_ascii(F.expr("substring(token, 2)"))
    return (mention_counts_df.withColumn("name_key", key)
            .join(screen_name_index(users), "name_key")
            .drop("name_key"))


def mention_graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who mentions whom: resolved mention occurrences per (author, account)."""
    occ = tag_occurrences(spark, tables_dir, "mentions", ["user_id"])
    per_token = count_occurrences(occ, ["user_id", "token"]).withColumnRenamed("user_id", "author_id")
    resolved = _resolve(per_token, read_table(spark, tables_dir, "users"))
    return (resolved.groupBy("author_id", F.col("user_id").alias("mentioned_id"))
            .agg(F.sum("n").cast("bigint").alias("n")))


def mentions_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(user_id, token, n)``: every mention that names an account, with its occurrences."""
    return _resolve(mention_counts(spark, tables_dir), read_table(spark, tables_dir, "users"))


def top_mentioned_accounts(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k accounts with most resolved mentions, with their follower counts."""
    users = read_table(spark, tables_dir, "users")
    resolved = _resolve(mention_counts(spark, tables_dir), users)
    per_account = resolved.groupBy("user_id").agg(F.sum("n").cast("bigint").alias("n"))
    top = top_k(per_account, k, "user_id")
    return (top.join(users.select("user_id", "screen_name", "followers"), "user_id")
            .select("rank", "user_id", "screen_name", "followers", "n"))


# ---------------------------------------------------------------- programs

def write_token_reports(counts: DataFrame, output_dir: str) -> str:
    """Replace the six text outputs below ``output_dir`` by those of ``(report, token, n)`` rows.

    ``words``, ``hashtags`` and ``mentions`` hold ``token<TAB>n`` lines;
    ``words_sorted``, ``hashtags_sorted`` and ``mentions_sorted`` hold
    ``n<TAB>token`` lines, n ascending then token.  All six change together;
    if one fails, the run fails and readers keep the earlier six.
    """
    outputs = {}
    for report in ("words", "hashtags", "mentions"):
        part = counts.where(F.col("report") == report).select("token", "n")
        outputs |= {report: count_lines(part), f"{report}_sorted": sorted_count_lines(part)}
    return write_outputs(outputs, output_dir)
