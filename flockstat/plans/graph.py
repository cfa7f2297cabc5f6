"""Jobs over adjacency snapshot files: loading, validation, hop distances, paths.

Adjacency lines read ``node distance n1:n2:...:`` with fields separated by
runs of spaces or tabs; 125 means "no start distance".  Lines of one node
merge (least distance, union of neighbours) and neighbours without a line
are nodes without out-edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockstat.operators import graph as G
from flockstat.operators.components import connected_components
from flockstat.session import scratch_path
from flockstat.sources import lines as L
from flockstat.sources import sinks
from flockstat.sources.tables import read_table


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.parse_graph_lines(read_table(spark, tables_dir, "graph_lines"))


def load_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per node: start distance and sorted distinct out-neighbours."""
    return L.load_graph(_parsed(spark, tables_dir))


def graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct directed edges of the adjacency lines."""
    return L.graph_edges_from_lines(_parsed(spark, tables_dir))


def reverse_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each node with an in-edge, its distinct in-neighbours ascending."""
    edges = graph_edges(spark, tables_dir)
    return edges.groupBy(F.col("dst").alias("node_id")).agg(
        F.array_sort(F.collect_list("src")).alias("in_neighbors"))


def graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every node with the least node of its connected part; edges join both ways."""
    parsed = _parsed(spark, tables_dir)
    found = connected_components(L.graph_edges_from_lines(parsed), "src", "dst").withColumnRenamed("node", "node_id")
    return (L.graph_node_ids(parsed).join(found, "node_id", "left")
            .select("node_id", F.coalesce("component", "node_id").alias("component_id")))


def graph_line_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation findings per line: blank, no_adjacency, repeat_node, dangling_neighbor."""
    raw = read_table(spark, tables_dir, "graph_lines")
    blank = (raw.where(F.size(F.regexp_extract_all("line", F.lit(r"[^ \t]+"), 0)) == 0)
             .select("file_name", "line_no", F.lit("blank").alias("issue")))
    parsed = L.parse_graph_lines(raw)
    no_adj = parsed.where(F.size("neighbors") == 0).select("file_name", "line_no", F.lit("no_adjacency").alias("issue"))
    repeats = (parsed.groupBy("node_id").agg(F.count(F.lit(1)).alias("_lines")).where(F.col("_lines") > 1)
               .join(parsed, "node_id").select("file_name", "line_no", F.lit("repeat_node").alias("issue")))
    line_nodes = parsed.select(F.col("node_id").alias("nb")).distinct()
    dangling = (parsed.select("file_name", "line_no", F.explode("neighbors").alias("nb"))
                .join(line_nodes, "nb", "left_anti")
                .select("file_name", "line_no").distinct()
                .select("file_name", "line_no", F.lit("dangling_neighbor").alias("issue")))
    return blank.unionByName(no_adj).unionByName(repeats).unionByName(dangling)


def relax_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One relaxation round from the start distances, for every node."""
    parsed = _parsed(spark, tables_dir)
    relaxed = G.relax_once(L.start_distances(parsed), L.graph_edges_from_lines(parsed))
    return (L.graph_node_ids(parsed).join(relaxed, "node_id", "left")
            .select("node_id", "distance", F.coalesce("changed", F.lit(False)).alias("changed")))


def _run(spark, tables_dir, state_dir=None, max_rounds=None, on_round=None):
    parsed = _parsed(spark, tables_dir)
    run = G.hop_distances(spark, L.graph_edges_from_lines(parsed), L.start_distances(parsed),
                          state_dir=state_dir, max_rounds=max_rounds, on_round=on_round)
    return parsed, run


def graph_hop_distances(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Hop distance of every node from the start nodes (null if unreached).

    With ``output_dir``, every round is also written as
    ``id<TAB>distance n1:n2:`` lines (125 for unreached) to
    ``output_dir/round=<r>``, the format the loader reads back.
    """
    on_round = None
    if output_dir is not None:
        nodes = load_graph(spark, tables_dir).drop("distance")

        def on_round(r, dist, _changed):
            sinks.write_graph(nodes.join(dist, "node_id", "left"), f"{output_dir}/round={r}")
    parsed, run = _run(spark, tables_dir, on_round=on_round)
    return L.graph_node_ids(parsed).join(G.final_distances(spark, run), "node_id", "left")


def graph_hop_distances_resume(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                               max_rounds: int | None = None) -> DataFrame:
    """Hop distances through the resumable run: rounds already complete in
    ``state_dir`` are kept, a partly written round is redone."""
    parsed, run = _run(spark, tables_dir, state_dir=state_dir or scratch_path(spark, "hops"),
                       max_rounds=max_rounds)
    return L.graph_node_ids(parsed).join(G.final_distances(spark, run), "node_id", "left")


def distance_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every node's distance and change flag after every round."""
    parsed, run = _run(spark, tables_dir)
    return G.distance_rounds(spark, run, L.graph_node_ids(parsed))


def hop_distance_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of nodes at each hop distance, unreached (null) included."""
    dist = graph_hop_distances(spark, tables_dir)
    return dist.groupBy("distance").agg(F.count(F.lit(1)).alias("nodes"))


def shortest_path(spark: SparkSession, tables_dir: str, source: int | None = None,
                  target: int | None = None) -> DataFrame:
    """One shortest directed path, the least sequence of ids, as (hop, node_id).

    By default the source is the least node with start distance 0 and the
    target the reachable node farthest from it (ties: least id).
    """
    parsed = _parsed(spark, tables_dir)
    edges = L.graph_edges_from_lines(parsed)
    if source is None:
        row = L.start_distances(parsed).where(F.col("distance") == 0).agg(F.min("node_id")).first()
        if row is None or row[0] is None:
            return spark.createDataFrame([], "hop int, node_id bigint")
        source = int(row[0])
    return G.path_rows(spark, G.lexmin_path_search(spark, edges, source, target), target)


def write_graph_line_issues(spark: SparkSession, tables_dir: str, table_path: str) -> None:
    """Write the validation findings to a table (Parquet)."""
    graph_line_issues(spark, tables_dir).write.parquet(table_path)


def write_distance_history(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    """Write every round's distances, partitioned by iteration."""
    distance_history(spark, tables_dir).write.partitionBy("iteration").parquet(output_path)
