"""Reference SQL (DuckDB dialect) for the post-feed jobs.

Each constant states, in plain SQL over the tables registered as views under
their own names, what the job of the same name returns.  The tests run them
with DuckDB and compare the rows with the Spark jobs' output.
"""

# First delivery of every post, its cleaned text, and its tokens with positions.
POSTS_CTE = r"""
posts AS (
  SELECT tweet_id, user_id, created_at, received_at, lang, client, retweet_of_id, text
  FROM (SELECT *, row_number() OVER (PARTITION BY tweet_id
                                     ORDER BY received_at, text NULLS LAST) AS rn
        FROM tweets)
  WHERE rn = 1
),
cleaned AS (
  SELECT *, regexp_replace(regexp_replace(regexp_replace(text,
              '(?s)http[s]?://t.co/[A-Za-z0-9]+', ' ', 'g'),
              '[^A-Za-z0-9@#]', ' ', 'g'),
              '#+', '#', 'g') AS clean
  FROM posts
),
all_tokens AS (
  SELECT c.tweet_id, c.user_id, c.lang, c.created_at, u.token, u.pos
  FROM cleaned c, unnest(regexp_extract_all(c.clean, '[^ ]+')) WITH ORDINALITY AS u(token, pos)
),
words AS (
  SELECT * FROM all_tokens
  WHERE lower(token) NOT IN (SELECT word FROM stop_words WHERE scope = 'all')
),
hashtags AS (
  SELECT c.tweet_id, c.user_id, c.created_at, u.token
  FROM cleaned c, unnest(regexp_extract_all(c.clean, '#[^ ]+')) AS u(token)
),
mentions AS (
  SELECT c.tweet_id, c.user_id, u.token
  FROM cleaned c, unnest(regexp_extract_all(c.clean, '@[^ ]+')) AS u(token)
)
"""

NORMALIZE_POST_TEXT_SQL = "WITH " + POSTS_CTE + "SELECT tweet_id, clean FROM cleaned"

TOKENIZE_POSTS_SQL = "WITH " + POSTS_CTE + r"""
SELECT c.tweet_id,
       coalesce(list_filter(regexp_extract_all(c.clean, '[^ ]+'),
                            lambda t: NOT list_contains(s.stops, lower(t))), []::VARCHAR[]) AS tokens
FROM cleaned c, (SELECT list(word) AS stops FROM stop_words WHERE scope = 'all') s
"""

POST_HASHTAGS_SQL = "WITH " + POSTS_CTE + r"""
SELECT tweet_id, coalesce(regexp_extract_all(clean, '#[^ ]+'), []::VARCHAR[]) AS hashtags FROM cleaned
"""

POST_MENTIONS_SQL = "WITH " + POSTS_CTE + r"""
SELECT tweet_id, coalesce(regexp_extract_all(clean, '@[^ ]+'), []::VARCHAR[]) AS mentions FROM cleaned
"""

WORD_COUNTS_SQL = "WITH " + POSTS_CTE + "SELECT token, count(*) AS n FROM words GROUP BY token"
HASHTAG_COUNTS_SQL = "WITH " + POSTS_CTE + "SELECT token, count(*) AS n FROM hashtags GROUP BY token"
MENTION_COUNTS_SQL = "WITH " + POSTS_CTE + "SELECT token, count(*) AS n FROM mentions GROUP BY token"

WORDS_BY_FREQUENCY_SQL = ("WITH " + POSTS_CTE +
                          "SELECT count(*) AS n, token FROM words GROUP BY token ORDER BY n, token")
HASHTAGS_BY_FREQUENCY_SQL = ("WITH " + POSTS_CTE +
                             "SELECT count(*) AS n, token FROM hashtags GROUP BY token ORDER BY n, token")
MENTIONS_BY_FREQUENCY_SQL = ("WITH " + POSTS_CTE +
                             "SELECT count(*) AS n, token FROM mentions GROUP BY token ORDER BY n, token")

TOKEN_FREQUENCY_REPORTS_SQL = "WITH " + POSTS_CTE + r"""
SELECT 'words' AS report, token, count(*) AS n FROM words GROUP BY token
UNION ALL SELECT 'hashtags', token, count(*) FROM hashtags GROUP BY token
UNION ALL SELECT 'mentions', token, count(*) FROM mentions GROUP BY token
"""

TOP_WORDS_SQL = "WITH " + POSTS_CTE + r"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, token) AS INTEGER) AS rank, token, n
FROM (SELECT token, count(*) AS n FROM words GROUP BY token)
QUALIFY rank <= 20
"""

WORD_COUNTS_BY_LANG_SQL = ("WITH " + POSTS_CTE +
                           "SELECT lang, token, count(*) AS n FROM words GROUP BY lang, token")

USER_HASHTAG_COUNTS_SQL = ("WITH " + POSTS_CTE +
                           "SELECT user_id, token AS hashtag, count(*) AS n FROM hashtags GROUP BY user_id, token")

HASHTAG_USERS_SQL = ("WITH " + POSTS_CTE +
                     "SELECT token AS hashtag, count(DISTINCT user_id) AS users, count(*) AS n "
                     "FROM hashtags GROUP BY token")

DAILY_HASHTAG_RANKINGS_SQL = "WITH " + POSTS_CTE + r"""
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY n DESC, hashtag) AS INTEGER) AS rank, hashtag, n
FROM (SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, token AS hashtag, count(*) AS n
      FROM hashtags GROUP BY ALL)
QUALIFY rank <= 10
"""

# Mentions resolve to the one account whose handle matches ignoring ASCII case.
RESOLVED_CTE = r""",
name_index AS (
  SELECT translate(screen_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name_key,
         min(user_id) AS mentioned_id
  FROM users GROUP BY 1 HAVING count(*) = 1
),
resolved AS (
  SELECT m.user_id AS author_id, i.mentioned_id
  FROM mentions m JOIN name_index i
    ON translate(substr(m.token, 2), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = i.name_key
)
"""

MENTION_GRAPH_EDGES_SQL = ("WITH " + POSTS_CTE + RESOLVED_CTE +
                           "SELECT author_id, mentioned_id, count(*) AS n FROM resolved GROUP BY ALL")

# Fewest mention hops from the most mentioned account (most distinct
# mentioning authors, ties least id) over author -> mentioned edges.
MENTION_HOP_DISTANCES_SQL = "WITH RECURSIVE " + POSTS_CTE + RESOLVED_CTE + r""",
medges AS (SELECT DISTINCT author_id AS src, mentioned_id AS dst FROM resolved WHERE author_id <> mentioned_id),
msource AS (SELECT dst AS node_id FROM medges GROUP BY dst ORDER BY count(*) DESC, dst LIMIT 1),
mhops(node_id, d) USING KEY (node_id) AS (
  SELECT node_id, CAST(0 AS BIGINT) FROM msource
  UNION
  (SELECT o.node_id, o.d
   FROM (SELECT e.dst AS node_id, min(w.d + 1) AS d
         FROM mhops w JOIN medges e ON e.src = w.node_id GROUP BY e.dst) o
   LEFT JOIN recurring.mhops r ON r.node_id = o.node_id
   WHERE r.d IS NULL OR o.d < r.d)
)
SELECT node_id AS user_id, d AS hops FROM mhops
"""

TOP_MENTIONED_ACCOUNTS_SQL = "WITH " + POSTS_CTE + RESOLVED_CTE + r"""
SELECT r.rank, r.user_id, u.screen_name, u.followers, r.n
FROM (SELECT CAST(row_number() OVER (ORDER BY n DESC, user_id) AS INTEGER) AS rank, user_id, n
      FROM (SELECT mentioned_id AS user_id, count(*) AS n FROM resolved GROUP BY 1)
      QUALIFY rank <= 100) r
JOIN users u USING (user_id)
"""
