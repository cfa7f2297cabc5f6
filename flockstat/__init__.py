"""flockstat: social-media text and follow-graph analytics on Spark.

The library turns a captured post feed, account profiles, the follow graph and
raw export files into word, hashtag and mention statistics, co-occurrence
tables, follower segments and hop distances.  Every job is a plain
DataFrame-in, DataFrame-out function built from Spark's own operators, so the
optimizer sees the whole plan and the work scales with the cluster.

Subpackages:

* ``sources``   - readers for the tables and the raw line-oriented exports, and
                  the text / table sinks the batch programs write.
* ``functions`` - column expressions: text cleaning, tokens, tags, parsing.
* ``operators`` - reusable DataFrame transformations (counts, co-occurrence,
                  k-means, graph relaxation, change-feed merge).
* ``plans``     - the named jobs: each takes ``(spark, tables_dir)`` and
                  returns the result DataFrame.
* ``streaming`` - Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
