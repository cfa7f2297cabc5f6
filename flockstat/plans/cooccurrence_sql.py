"""Reference SQL (DuckDB dialect) for the co-occurrence jobs.

``firsts`` is each distinct word of a post with its first position; a pair
(w, u) counts every position holding u other than w's first position, and the
marginal of w sums (list length - 1) over the posts holding w.
"""

from flockstat.plans.posts_sql import POSTS_CTE

# Token lists: stop words of every scope removed.
TOKEN_LISTS_CTE = POSTS_CTE + r""",
lists AS (
  SELECT tweet_id, pos, token FROM all_tokens
  WHERE lower(token) NOT IN (SELECT word FROM stop_words)
)
"""

# Hashtag lists: each post's hashtags with positions.
HASHTAG_LISTS_CTE = POSTS_CTE + r""",
lists AS (
  SELECT c.tweet_id, u.pos, u.token
  FROM cleaned c, unnest(regexp_extract_all(c.clean, '#[^ ]+')) WITH ORDINALITY AS u(token, pos)
)
"""

PAIRS_CTE = r""",
sizes AS (SELECT tweet_id, count(*) AS m FROM lists GROUP BY 1),
firsts AS (SELECT tweet_id, token AS word, min(pos) AS first_pos FROM lists GROUP BY 1, 2),
pairs AS (
  SELECT f.word, l.token AS neighbor, count(*) AS n
  FROM firsts f JOIN lists l ON f.tweet_id = l.tweet_id AND l.pos <> f.first_pos
  GROUP BY 1, 2
),
marginals AS (
  SELECT f.word, CAST(sum(s.m - 1) AS BIGINT) AS total
  FROM firsts f JOIN sizes s USING (tweet_id) GROUP BY 1
),
freqs AS (
  SELECT p.word, p.neighbor, p.n, p.n / m.total AS rel_freq
  FROM pairs p JOIN marginals m USING (word)
)
"""

_W = "WITH " + TOKEN_LISTS_CTE + PAIRS_CTE
_H = "WITH " + HASHTAG_LISTS_CTE + PAIRS_CTE

PAIR_COUNTS_SQL = _W + "SELECT word, neighbor, n FROM pairs"
WORD_MARGINALS_SQL = _W + "SELECT word, total FROM marginals"
PAIR_FREQUENCIES_SQL = _W + "SELECT word, neighbor, n, rel_freq FROM freqs"

PAIR_COOCCURRENCE_REPORT_SQL = _W + r"""
SELECT word, neighbor, value FROM (
  SELECT word, '*' AS neighbor, CAST(total AS DOUBLE) AS value FROM marginals
  UNION ALL SELECT word, neighbor, rel_freq FROM freqs)
ORDER BY word, neighbor <> '*', neighbor
"""

STRIPE_COUNTS_SQL = _W + r"""
SELECT m.word, coalesce(s.stripe, MAP {}::MAP(VARCHAR, BIGINT)) AS stripe
FROM marginals m LEFT JOIN (SELECT word, map_from_entries(list((neighbor, n))) AS stripe
                            FROM pairs GROUP BY word) s USING (word)
"""

STRIPE_COOCCURRENCE_REPORT_SQL = _W + r"""
SELECT m.word, coalesce(s.stripe, MAP {}::MAP(VARCHAR, DOUBLE)) AS stripe
FROM marginals m LEFT JOIN (SELECT word, map_from_entries(list((neighbor, rel_freq))) AS stripe
                            FROM freqs GROUP BY word) s USING (word)
"""

HASHTAG_PAIR_COOCCURRENCE_SQL = _H + "SELECT word, neighbor, n, rel_freq FROM freqs"

HASHTAG_STRIPE_COOCCURRENCE_SQL = _H + r"""
SELECT m.word, coalesce(s.stripe, MAP {}::MAP(VARCHAR, DOUBLE)) AS stripe
FROM marginals m LEFT JOIN (SELECT word, map_from_entries(list((neighbor, rel_freq))) AS stripe
                            FROM freqs GROUP BY word) s USING (word)
"""

TOP_NEIGHBORS_PER_WORD_SQL = _W + r"""
SELECT word, CAST(row_number() OVER (PARTITION BY word ORDER BY n DESC, neighbor) AS INTEGER) AS rank,
       neighbor, n, rel_freq
FROM freqs
QUALIFY rank <= 10
"""

HASHTAG_PAIR_REPORT_SQL = _H + r"""
SELECT word, neighbor, value FROM (
  SELECT word, '*' AS neighbor, CAST(total AS DOUBLE) AS value FROM marginals
  UNION ALL SELECT word, neighbor, rel_freq FROM freqs)
ORDER BY word, neighbor <> '*', neighbor
"""
