"""Reference SQL (DuckDB dialect) for engagement and network jobs; each constant states what the job of the same name returns."""

from flockstat.plans.posts_sql import POSTS_CTE

POST_ENGAGEMENT_SQL = "WITH " + POSTS_CTE + r""",
versions AS (
  SELECT user_id, changed_at, arg_max({'followers': CASE WHEN op <> 'delete' THEN followers END}, update_id) AS version
  FROM user_updates WHERE op = 'delete' OR followers IS NOT NULL GROUP BY user_id, changed_at
),
written AS (
  SELECT p.tweet_id, p.user_id, p.created_at,
         CASE WHEN v.user_id IS NULL THEN u.followers ELSE v.version.followers END AS followers
  FROM posts p ASOF LEFT JOIN versions v ON p.user_id = v.user_id AND p.created_at >= v.changed_at
  LEFT JOIN users u ON u.user_id = p.user_id
),
copies AS (SELECT retweet_of_id AS tweet_id, count(*) AS reposts FROM posts WHERE retweet_of_id IS NOT NULL GROUP BY 1)
SELECT w.tweet_id, w.user_id, w.created_at, w.followers, coalesce(c.reposts, 0) AS reposts,
       CASE WHEN w.followers <> 0 THEN coalesce(c.reposts, 0) / w.followers END AS rate
FROM written w LEFT JOIN copies c USING (tweet_id)
"""

COORDINATED_ACCOUNTS_SQL = "WITH " + POSTS_CTE + r""",
tagged AS (SELECT DISTINCT tweet_id, user_id, created_at, token FROM hashtags)
SELECT a.user_id AS account_a, b.user_id AS account_b,
       least(count(DISTINCT a.tweet_id), count(DISTINCT b.tweet_id)) AS repeats, count(DISTINCT a.token) AS hashtags
FROM tagged a JOIN tagged b ON a.token = b.token AND a.user_id < b.user_id
     AND b.created_at BETWEEN a.created_at - INTERVAL 60 SECOND AND a.created_at + INTERVAL 60 SECOND
GROUP BY 1, 2 HAVING repeats >= 3
"""

FOLLOW_CLUSTERING_SQL = r"""
WITH pairs AS (SELECT DISTINCT least(follower_id, followee_id) AS low, greatest(follower_id, followee_id) AS high
               FROM follows WHERE follower_id <> followee_id),
near AS (SELECT low AS user_id, high AS other FROM pairs UNION ALL SELECT high, low FROM pairs),
closed AS (SELECT a.user_id, count(*) AS triangles
           FROM near a JOIN near b ON a.user_id = b.user_id AND a.other < b.other
           JOIN pairs p ON p.low = a.other AND p.high = b.other GROUP BY 1)
SELECT user_id, n AS neighbors, coalesce(triangles, 0) AS triangles,
       CASE WHEN n > 1 THEN coalesce(triangles, 0) / (n * (n - 1) / 2) END AS clustering
FROM (SELECT user_id, count(*) AS n FROM near GROUP BY 1) LEFT JOIN closed USING (user_id)
"""

STREAMING_ACCOUNT_SESSIONS_SQL = "WITH " + POSTS_CTE + r""",
marked AS (
  SELECT user_id, created_at, CASE WHEN created_at - lag(created_at) OVER w < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
  FROM posts WINDOW w AS (PARTITION BY user_id ORDER BY created_at)
),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY created_at ROWS UNBOUNDED PRECEDING) AS number FROM marked)
SELECT user_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS posts
FROM numbered GROUP BY user_id, number
"""
