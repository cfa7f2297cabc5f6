"""Reference SQL (DuckDB dialect) for the loader, clustering-step, graph,
follow-graph, saved-count, feed and profile jobs.

Each constant states what the job of the same name returns, over the tables
registered as views under their own names.  ``ALL`` maps job names to them.
"""

from flockstat.plans.posts_sql import POSTS_CTE

# ---------------------------------------------------------------- users

USER_FIELDS_CTE = r"""
user_fields AS (
  SELECT file_name, line_no, line, split_part(line, ',', 1) AS user_name,
         CASE WHEN strpos(line, ',') > 0
              THEN regexp_replace(split_part(line, ',', 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS t
  FROM user_lines
),
kept_users AS (
  SELECT file_name, line_no, user_name, TRY_CAST(t AS BIGINT) AS followers FROM user_fields
  WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
),
seeds AS (
  SELECT CAST(i AS INTEGER) AS cluster_id, CAST(500 * (i - 1) * (i + 2) AS BIGINT) AS c
  FROM range(1, 11) AS r(i)
),
assigned AS (
  SELECT u.file_name, u.line_no, u.followers, s.cluster_id
  FROM kept_users u, seeds s
  QUALIFY row_number() OVER (PARTITION BY u.file_name, u.line_no
                             ORDER BY abs(CAST(u.followers AS HUGEINT) - s.c), s.cluster_id) = 1
),
step AS (
  SELECT s.cluster_id, s.c AS old_c, coalesce(count(a.followers), 0) AS size,
         sum(CAST(a.followers AS HUGEINT)) AS total
  FROM seeds s LEFT JOIN assigned a USING (cluster_id) GROUP BY ALL
),
stepped AS (
  SELECT cluster_id, CAST(old_c AS DOUBLE) AS old_centroid, size,
         CAST(CASE WHEN size = 0 THEN 0
                   WHEN total >= 0 THEN total // size
                   ELSE -((-total) // size) END AS DOUBLE) AS new_centroid
  FROM step
)
"""

LOAD_USERS_SQL = "WITH " + USER_FIELDS_CTE + "SELECT file_name, line_no, user_name, followers FROM kept_users"

USER_LINE_REJECTS_SQL = "WITH " + USER_FIELDS_CTE + r"""
SELECT file_name, line_no, line,
       CASE WHEN trim(line) = '' THEN 'blank line'
            WHEN t IS NULL THEN 'no comma'
            WHEN t = '' THEN 'empty count'
            WHEN lower(t) = 'followers' THEN 'header line'
            WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN 'count does not fit 64 bits'
            WHEN regexp_full_match(t, '[+-]?[0-9]*\.[0-9]*') THEN 'decimal count'
            ELSE 'count is not an integer' END AS reason
FROM user_fields
WHERE NOT coalesce(regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL, false)
"""

ASSIGN_CLUSTERS_SQL = "WITH " + USER_FIELDS_CTE + "SELECT file_name, line_no, followers, cluster_id FROM assigned"

KMEANS_STEP_SQL = ("WITH " + USER_FIELDS_CTE +
                   "SELECT cluster_id, new_centroid AS centroid, size FROM stepped")

CENTROID_SHIFT_SQL = "WITH " + USER_FIELDS_CTE + r"""
SELECT cluster_id, old_centroid, new_centroid, new_centroid - old_centroid AS shift,
       size > 0 AND abs(new_centroid - old_centroid) <= 0.005 AS converged
FROM stepped
"""

# Lloyd rounds over ``kvals(v, w)`` (distinct values and their counts) from
# the seeds 500 (i-1) (i+2).  A round runs while the previous one has not
# converged (every cluster non-empty and no centroid moving over 0.005) and
# fewer than 50 rounds are done.  ``exact`` switches from means truncated
# toward zero to exact means; ``keep_empty`` keeps an empty cluster's
# centroid instead of setting it to 0.
def kmeans_rounds_cte(exact: bool = False, keep_empty: bool = False) -> str:
    if exact:
        dist = "abs(CAST(kv.v AS DOUBLE) - kc.centroid)"
        mean = "CAST(a.total AS DOUBLE) / a.n"
    else:
        dist = "abs(CAST(kv.v AS HUGEINT) - CAST(kc.centroid AS HUGEINT))"
        mean = "CAST(CASE WHEN a.total >= 0 THEN a.total // a.n ELSE -((-a.total) // a.n) END AS DOUBLE)"
    empty = "c.centroid" if keep_empty else "CAST(0 AS DOUBLE)"
    return r"""
km(iteration, cluster_id, centroid, size, go) AS (
  SELECT 0, CAST(i AS INTEGER), CAST(500 * (i - 1) * (i + 2) AS DOUBLE), CAST(0 AS BIGINT), true
  FROM range(1, 11) AS r(i)
  UNION ALL
  SELECT iteration, cluster_id, centroid, size,
         iteration < 50 AND NOT bool_and(size > 0 AND abs(centroid - old) <= 0.005) OVER () AS go
  FROM (
    SELECT c.iteration + 1 AS iteration, c.cluster_id, c.centroid AS old,
           CASE WHEN a.n IS NULL THEN {empty} ELSE {mean} END AS centroid,
           CAST(coalesce(a.n, 0) AS BIGINT) AS size
    FROM km c
    LEFT JOIN (
      SELECT cluster_id, sum(w) AS n, sum(CAST(v AS HUGEINT) * w) AS total
      FROM (SELECT kv.v, kv.w, kc.cluster_id FROM kvals kv, km kc WHERE kc.go
            QUALIFY row_number() OVER (PARTITION BY kv.v ORDER BY {dist}, kc.cluster_id) = 1)
      GROUP BY cluster_id
    ) a USING (cluster_id)
    WHERE c.go)
),
km_final AS (SELECT cluster_id, centroid, size FROM km WHERE iteration = (SELECT max(iteration) FROM km))
""".format(dist=dist, mean=mean, empty=empty)


# The nearest final centroid of a value, ties to the lowest id.
NEAREST_FINAL = r"""
(SELECT f.cluster_id FROM km_final f
 ORDER BY abs(CAST({v} AS HUGEINT) - CAST(f.centroid AS HUGEINT)), f.cluster_id LIMIT 1)
"""

USER_KVALS = r"""
kvals AS (SELECT followers AS v, count(*) AS w FROM kept_users GROUP BY followers),
"""

FOLLOWER_KMEANS_SQL = ("WITH RECURSIVE " + USER_FIELDS_CTE + "," + USER_KVALS + kmeans_rounds_cte() +
                       "SELECT cluster_id, centroid, size FROM km_final")

KMEANS_HISTORY_SQL = ("WITH RECURSIVE " + USER_FIELDS_CTE + "," + USER_KVALS + kmeans_rounds_cte() +
                      "SELECT CAST(iteration AS INTEGER) AS iteration, cluster_id, centroid, size "
                      "FROM km WHERE iteration > 0")

KMEANS_EXACT_MEAN_SQL = ("WITH RECURSIVE " + USER_FIELDS_CTE + "," + USER_KVALS +
                         kmeans_rounds_cte(exact=True) + "SELECT cluster_id, centroid, size FROM km_final")

KMEANS_KEEP_EMPTY_SQL = ("WITH RECURSIVE " + USER_FIELDS_CTE + "," + USER_KVALS +
                         kmeans_rounds_cte(keep_empty=True) + "SELECT cluster_id, centroid, size FROM km_final")

USER_SEGMENTS_SQL = ("WITH RECURSIVE " + USER_FIELDS_CTE + "," + USER_KVALS + kmeans_rounds_cte() + r"""
SELECT u.file_name, u.line_no, u.user_name, u.followers, s.cluster_id, f.centroid
FROM kept_users u,
     LATERAL (SELECT """ + NEAREST_FINAL.format(v="u.followers") + r""" AS cluster_id) s
JOIN km_final f ON f.cluster_id = s.cluster_id
""")

# Latest follower count per account from the change feed: the greatest
# (changed_at, update_id) among its non-delete events with a count; accounts
# whose greatest event overall is a delete are left out.
SEGMENT_NEW_ACCOUNTS_SQL = ("WITH RECURSIVE " + USER_FIELDS_CTE + "," + USER_KVALS + kmeans_rounds_cte() + r""",
last_any AS (SELECT user_id, arg_max(op, (changed_at, update_id)) AS last_op FROM user_updates GROUP BY user_id),
latest AS (
  SELECT user_id, arg_max(followers, (changed_at, update_id)) AS followers FROM user_updates
  WHERE op <> 'delete' AND followers IS NOT NULL GROUP BY user_id
),
scored AS (
  SELECT l.user_id, l.followers, """ + NEAREST_FINAL.format(v="l.followers") + r""" AS cluster_id
  FROM latest l JOIN last_any a USING (user_id) WHERE a.last_op <> 'delete'
)
SELECT s.user_id, s.followers, s.cluster_id, f.centroid FROM scored s JOIN km_final f USING (cluster_id)
""")


SEGMENT_HASHTAGS_SQL = ("WITH RECURSIVE " + POSTS_CTE + r""",
kvals AS (SELECT followers AS v, count(*) AS w FROM users WHERE followers IS NOT NULL GROUP BY followers),
""" + kmeans_rounds_cte() + r""",
segments AS (
  SELECT u.user_id, """ + NEAREST_FINAL.format(v="u.followers") + r""" AS cluster_id
  FROM users u WHERE u.followers IS NOT NULL
)
SELECT s.cluster_id, h.token AS hashtag, count(*) AS n FROM hashtags h JOIN segments s USING (user_id) GROUP BY ALL
""")

# ---------------------------------------------------------------- saved counts

SAVED_COUNTS_CTE = r"""
count_fields AS (
  SELECT file_name, line_no, regexp_extract_all(line, '[^ \t\r\n\f]+') AS f FROM count_lines
),
saved AS (
  SELECT file_name, line_no, f[1] AS token, CAST(CAST(f[2] AS INTEGER) AS BIGINT) AS n
  FROM count_fields WHERE len(f) = 2
)
"""

LOAD_SAVED_COUNTS_SQL = "WITH " + SAVED_COUNTS_CTE + "SELECT file_name, line_no, token, n FROM saved"

SORT_SAVED_COUNTS_SQL = ("WITH " + SAVED_COUNTS_CTE +
                         "SELECT n, token, file_name, line_no FROM saved ORDER BY n, token, file_name, line_no")

MERGE_SAVED_COUNTS_SQL = ("WITH " + SAVED_COUNTS_CTE +
                          "SELECT token, CAST(sum(n) AS BIGINT) AS n FROM saved GROUP BY token")

UPDATE_COUNTS_WITH_NEW_POSTS_SQL = "WITH " + POSTS_CTE + "," + SAVED_COUNTS_CTE + r"""
SELECT token, CAST(sum(n) AS BIGINT) AS n FROM (
  SELECT token, n FROM saved
  UNION ALL SELECT token, 1 FROM words)
GROUP BY token
"""

# ---------------------------------------------------------------- feed

TWEET_INGEST_SQL = "WITH " + POSTS_CTE + r"""
SELECT *, CAST(timezone('UTC', created_at) AS DATE) AS created_date FROM posts
"""

STREAMING_TWEET_DEDUP_SQL = "WITH " + POSTS_CTE + "SELECT * FROM posts"

FEED_DELIVERY_REPORT_SQL = r"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY received_at, text NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY tweet_id) AS copies
  FROM tweets
)
SELECT CAST(timezone('UTC', created_at) AS DATE) AS day,
       CAST(sum(copies) AS BIGINT) AS deliveries, count(*) AS posts,
       CAST(sum(copies) - count(*) AS BIGINT) AS redelivered,
       count(*) FILTER (WHERE received_at - created_at > INTERVAL 1 HOUR) AS late_posts,
       count(*) FILTER (WHERE text IS NULL) AS null_text_posts
FROM ranked WHERE rn = 1 GROUP BY 1
"""

# Events replayed literally: order per account, cut at the last delete.
USERS_CURRENT_UPSERT_SQL = r"""
WITH ev AS (SELECT DISTINCT user_id, update_id, op, screen_name, followers, friends, changed_at FROM user_updates),
ordered AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY changed_at, update_id) AS seq FROM ev),
lastdel AS (SELECT user_id, max(seq) AS del_seq FROM ordered WHERE op = 'delete' GROUP BY 1),
after_del AS (
  SELECT o.* FROM ordered o LEFT JOIN lastdel d USING (user_id)
  WHERE o.op <> 'delete' AND (d.del_seq IS NULL OR o.seq > d.del_seq)
),
vals AS (
  SELECT user_id,
         arg_max(screen_name, seq) FILTER (WHERE screen_name IS NOT NULL) AS screen_name,
         arg_max(followers, seq) FILTER (WHERE followers IS NOT NULL) AS followers,
         arg_max(friends, seq) FILTER (WHERE friends IS NOT NULL) AS friends
  FROM after_del GROUP BY 1
),
lastev AS (SELECT user_id, arg_max(op, seq) AS last_op, arg_max(changed_at, seq) AS last_changed_at
           FROM ordered GROUP BY 1)
SELECT coalesce(u.user_id, l.user_id) AS user_id,
       coalesce(v.screen_name, CASE WHEN d.user_id IS NULL THEN u.screen_name END) AS screen_name,
       coalesce(v.followers, CASE WHEN d.user_id IS NULL THEN u.followers END) AS followers,
       coalesce(v.friends, CASE WHEN d.user_id IS NULL THEN u.friends END) AS friends,
       l.last_changed_at
FROM users u
FULL JOIN lastev l ON u.user_id = l.user_id
LEFT JOIN vals v ON v.user_id = coalesce(u.user_id, l.user_id)
LEFT JOIN lastdel d ON d.user_id = coalesce(u.user_id, l.user_id)
WHERE l.user_id IS NULL OR l.last_op <> 'delete'
"""

# ---------------------------------------------------------------- adjacency files

GRAPH_CTE = r"""
gfields AS (SELECT file_name, line_no, regexp_extract_all(line, '[^ \t]+') AS f FROM graph_lines),
glines AS (
  SELECT file_name, line_no, CAST(f[1] AS BIGINT) AS node_id,
         CASE WHEN len(f) > 1 AND CAST(f[2] AS BIGINT) <> 125 THEN CAST(f[2] AS BIGINT) END AS distance,
         list_transform(list_filter(string_split(coalesce(f[3], ''), ':'), lambda x: x <> ''),
                        lambda x: CAST(x AS BIGINT)) AS nb
  FROM gfields WHERE len(f) > 0
),
gedges AS (SELECT DISTINCT node_id AS src, unnest(nb) AS dst FROM glines),
gids AS (SELECT node_id FROM glines UNION SELECT dst FROM gedges),
gstarts AS (SELECT node_id, min(distance) AS d FROM glines WHERE distance IS NOT NULL GROUP BY 1)
"""

LOAD_GRAPH_SQL = "WITH " + GRAPH_CTE + r"""
SELECT i.node_id, s.d AS distance, coalesce(a.nb, []::BIGINT[]) AS neighbors
FROM gids i LEFT JOIN gstarts s USING (node_id)
LEFT JOIN (SELECT src AS node_id, list(dst ORDER BY dst) AS nb FROM gedges GROUP BY 1) a USING (node_id)
"""

GRAPH_EDGES_SQL = "WITH " + GRAPH_CTE + "SELECT src, dst FROM gedges"

REVERSE_ADJACENCY_SQL = ("WITH " + GRAPH_CTE +
                         "SELECT dst AS node_id, list(src ORDER BY src) AS in_neighbors FROM gedges GROUP BY dst")

RELAX_DISTANCES_SQL = "WITH " + GRAPH_CTE + r""",
offers AS (SELECT e.dst AS node_id, min(s.d + 1) AS o FROM gedges e JOIN gstarts s ON e.src = s.node_id GROUP BY 1),
relaxed AS (
  SELECT i.node_id, s.d, o.o,
         CASE WHEN s.d IS NULL THEN o.o WHEN o.o IS NULL THEN s.d ELSE least(s.d, o.o) END AS distance
  FROM gids i LEFT JOIN gstarts s USING (node_id) LEFT JOIN offers o USING (node_id)
)
SELECT node_id, distance, (distance IS NOT NULL AND (d IS NULL OR distance < d)) AS changed FROM relaxed
"""

GRAPH_LINE_ISSUES_SQL = "WITH " + GRAPH_CTE + r"""
SELECT file_name, line_no, 'blank' AS issue FROM gfields WHERE len(f) = 0
UNION ALL
SELECT file_name, line_no, 'no_adjacency' FROM glines WHERE len(nb) = 0
UNION ALL
SELECT file_name, line_no, 'repeat_node' FROM glines
WHERE node_id IN (SELECT node_id FROM glines GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT DISTINCT l.file_name, l.line_no, 'dangling_neighbor'
FROM glines l, unnest(l.nb) AS u(n)
WHERE u.n NOT IN (SELECT node_id FROM glines)
"""

# Hop distances from the start distances: a node's distance is the least
# start distance of some node plus the fewest edges from it.  Each recursive
# step offers the nodes improved in the previous step to their out-neighbours
# and keeps only strict improvements, so it stops once nothing changes.
HOP_DIST_CTE = r"""
hop_dist(node_id, d) USING KEY (node_id) AS (
  SELECT node_id, d FROM gstarts
  UNION
  (SELECT o.node_id, o.d
   FROM (SELECT e.dst AS node_id, min(w.d + 1) AS d
         FROM hop_dist w JOIN gedges e ON e.src = w.node_id GROUP BY e.dst) o
   LEFT JOIN recurring.hop_dist r ON r.node_id = o.node_id
   WHERE r.d IS NULL OR o.d < r.d)
)
"""

GRAPH_HOP_DISTANCES_SQL = "WITH RECURSIVE " + GRAPH_CTE + "," + HOP_DIST_CTE + r"""
SELECT i.node_id, h.d AS distance FROM gids i LEFT JOIN hop_dist h USING (node_id)
"""

HOP_DISTANCE_HISTOGRAM_SQL = "WITH RECURSIVE " + GRAPH_CTE + "," + HOP_DIST_CTE + r"""
SELECT h.d AS distance, count(*) AS nodes FROM gids i LEFT JOIN hop_dist h USING (node_id) GROUP BY 1
"""

# Round r relaxes every node once from the state after round r - 1; a round is
# computed only while the previous one changed something (round 0, the start
# distances, counts as a change), so the last round is the first unchanged one.
DISTANCE_HISTORY_SQL = "WITH RECURSIVE " + GRAPH_CTE + r""",
rounds(iteration, node_id, distance, changed, any_changed) AS (
  SELECT 0, i.node_id, s.d, false, true FROM gids i LEFT JOIN gstarts s USING (node_id)
  UNION ALL
  SELECT iteration, node_id, distance, changed, bool_or(changed) OVER () FROM (
    SELECT p.iteration + 1 AS iteration, p.node_id,
           CASE WHEN o.o IS NULL THEN p.distance WHEN p.distance IS NULL THEN o.o
                ELSE least(p.distance, o.o) END AS distance,
           (o.o IS NOT NULL AND (p.distance IS NULL OR o.o < p.distance)) AS changed
    FROM rounds p
    LEFT JOIN (SELECT e.dst, min(q.distance + 1) AS o
               FROM rounds q JOIN gedges e ON e.src = q.node_id GROUP BY e.dst) o ON o.dst = p.node_id
    WHERE p.any_changed)
)
SELECT CAST(iteration AS INTEGER) AS iteration, node_id, distance, changed FROM rounds WHERE iteration > 0
"""

# Breadth-first levels from one source, each node carrying its least path:
# all candidate paths of a level have the same length, so the least path of a
# node is the least of its in-neighbours' least paths extended by the node.
LEAST_PATHS_CTE = r"""
least_paths(node_id, hops, path) USING KEY (node_id) AS (
  SELECT node_id, 0, [node_id] FROM path_source
  UNION
  (SELECT e.dst, any_value(w.hops) + 1, min(list_append(w.path, e.dst))
   FROM least_paths w JOIN path_edges e ON e.src = w.node_id
   WHERE e.dst NOT IN (SELECT node_id FROM recurring.least_paths)
   GROUP BY e.dst)
),
path_target AS (SELECT node_id FROM least_paths ORDER BY hops DESC, node_id LIMIT 1)
"""

LEAST_PATH_ROWS = r"""
SELECT CAST(unnest(range(0, len(p.path))) AS INTEGER) AS hop, unnest(p.path) AS {node}
FROM least_paths p JOIN path_target t USING (node_id)
"""

SHORTEST_PATH_SQL = ("WITH RECURSIVE " + GRAPH_CTE + r""",
path_edges AS (SELECT src, dst FROM gedges),
path_source AS (SELECT min(node_id) AS node_id FROM gstarts WHERE d = 0 HAVING min(node_id) IS NOT NULL),
""" + LEAST_PATHS_CTE + LEAST_PATH_ROWS.format(node="node_id"))

# ---------------------------------------------------------------- follow graph

# Follow edges run from followee to follower; the default source is the
# followee with most distinct followers, ties least id.
FOLLOW_EDGES_CTE = r"""
fedges AS (SELECT DISTINCT followee_id AS src, follower_id AS dst FROM follows WHERE followee_id <> follower_id),
fsource AS (SELECT src AS node_id FROM fedges GROUP BY src ORDER BY count(*) DESC, src LIMIT 1)
"""

FOLLOWS_HOP_DISTANCES_SQL = "WITH RECURSIVE " + FOLLOW_EDGES_CTE + r""",
fhops(node_id, d) USING KEY (node_id) AS (
  SELECT node_id, CAST(0 AS BIGINT) FROM fsource
  UNION
  (SELECT o.node_id, o.d
   FROM (SELECT e.dst AS node_id, min(w.d + 1) AS d
         FROM fhops w JOIN fedges e ON e.src = w.node_id GROUP BY e.dst) o
   LEFT JOIN recurring.fhops r ON r.node_id = o.node_id
   WHERE r.d IS NULL OR o.d < r.d)
)
SELECT node_id AS user_id, d AS hops FROM fhops
"""

AUDIENCE_WITHIN_TWO_HOPS_SQL = "WITH " + FOLLOW_EDGES_CTE + r""",
one AS (SELECT DISTINCT e.dst AS user_id FROM fedges e JOIN fsource s ON e.src = s.node_id),
two AS (SELECT DISTINCT e.dst AS user_id FROM fedges e JOIN one o ON e.src = o.user_id
        WHERE e.dst NOT IN (SELECT user_id FROM one) AND e.dst NOT IN (SELECT node_id FROM fsource))
SELECT user_id, 1 AS hops FROM one UNION ALL SELECT user_id, 2 FROM two
"""

FOLLOWS_SHORTEST_PATH_SQL = ("WITH RECURSIVE " + FOLLOW_EDGES_CTE + r""",
path_edges AS (SELECT src, dst FROM fedges),
path_source AS (SELECT node_id FROM fsource),
""" + LEAST_PATHS_CTE + LEAST_PATH_ROWS.format(node="user_id"))


FOLLOWER_DEGREE_COUNTS_SQL = r"""
WITH e AS (SELECT DISTINCT followee_id AS src, follower_id AS dst FROM follows WHERE followee_id <> follower_id),
credits AS (SELECT src AS user_id, 1 AS fr, 0 AS fg FROM e UNION ALL SELECT dst, 0, 1 FROM e)
SELECT user_id, CAST(sum(fr) AS BIGINT) AS followers_n, CAST(sum(fg) AS BIGINT) AS following_n
FROM credits GROUP BY 1
"""

ALL = {
    "load_users": LOAD_USERS_SQL,
    "user_line_rejects": USER_LINE_REJECTS_SQL,
    "assign_clusters": ASSIGN_CLUSTERS_SQL,
    "kmeans_step": KMEANS_STEP_SQL,
    "centroid_shift": CENTROID_SHIFT_SQL,
    "load_saved_counts": LOAD_SAVED_COUNTS_SQL,
    "sort_saved_counts": SORT_SAVED_COUNTS_SQL,
    "merge_saved_counts": MERGE_SAVED_COUNTS_SQL,
    "update_counts_with_new_posts": UPDATE_COUNTS_WITH_NEW_POSTS_SQL,
    "tweet_ingest": TWEET_INGEST_SQL,
    "feed_delivery_report": FEED_DELIVERY_REPORT_SQL,
    "users_current_upsert": USERS_CURRENT_UPSERT_SQL,
    "load_graph": LOAD_GRAPH_SQL,
    "graph_edges": GRAPH_EDGES_SQL,
    "reverse_adjacency": REVERSE_ADJACENCY_SQL,
    "relax_distances": RELAX_DISTANCES_SQL,
    "graph_line_issues": GRAPH_LINE_ISSUES_SQL,
    "follower_kmeans": FOLLOWER_KMEANS_SQL,
    "kmeans_resume": FOLLOWER_KMEANS_SQL,
    "kmeans_history": KMEANS_HISTORY_SQL,
    "kmeans_exact_mean": KMEANS_EXACT_MEAN_SQL,
    "kmeans_keep_empty": KMEANS_KEEP_EMPTY_SQL,
    "user_segments": USER_SEGMENTS_SQL,
    "segment_new_accounts": SEGMENT_NEW_ACCOUNTS_SQL,
    "segment_hashtags": SEGMENT_HASHTAGS_SQL,
    "graph_hop_distances": GRAPH_HOP_DISTANCES_SQL,
    "graph_hop_distances_resume": GRAPH_HOP_DISTANCES_SQL,
    "hop_distance_histogram": HOP_DISTANCE_HISTOGRAM_SQL,
    "distance_history": DISTANCE_HISTORY_SQL,
    "shortest_path": SHORTEST_PATH_SQL,
}

STREAMING_HASHTAG_TRENDS_SQL = "WITH " + POSTS_CTE + r"""
SELECT date_trunc('hour', timezone('UTC', c.created_at)) AS window_start, u.token AS hashtag, count(*) AS n
FROM cleaned c, unnest(regexp_extract_all(c.clean, '#[^ ]+')) AS u(token)
WHERE c.received_at - c.created_at <= INTERVAL 6 HOUR
GROUP BY ALL
"""
