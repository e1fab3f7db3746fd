"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyhouse.sources.scratch import materialize, write_and_reload, temporary_folder
from rallyhouse.sources.storage import join

# The first passes order by node id instead of hash, so a star centred on its smallest node
# contracts in one pass.
_PLAIN_PASSES = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a component `label` for each `node` of the undirected edges (`a`, `b`).

    Each pass labels every node with the id that has the smallest hash among itself and its
    neighbours, then merges nodes with the same label. Reseeding the hash on each pass removes a
    constant fraction of the nodes regardless of topology, so even a long chain needs only
    O(log n) passes, each over a smaller graph. Join inputs are materialized so that Spark can
    split the skewed partitions of high-degree nodes.
    """
    with temporary_folder(edges.sparkSession, "components") as folder:
        label_maps = []
        graph = write_and_reload(_to_undirected_edges(edges), join(folder, "graph"))
        while not label_maps or not graph.isEmpty():
            iteration = len(label_maps)
            label_maps.append(
                write_and_reload(
                    _assign_labels(graph, iteration), join(folder, f"names-{iteration}")
                )
            )
            graph = write_and_reload(
                _contract_graph(graph, label_maps[-1]),
                join(folder, f"graph-{iteration}"),
            )
        labels = label_maps.pop()
        for label_map in reversed(label_maps):
            joined = label_map.join(labels.toDF("label", "final"), "label", "left")
            labels = joined.select("node", F.coalesce("final", "label").alias("label"))
        return materialize(labels)


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _assign_labels(graph: DataFrame, seed: int) -> DataFrame:
    order_by_id = seed < _PLAIN_PASSES
    priorities = {
        endpoint: F.lit(0) if order_by_id else F.xxhash64(F.lit(seed), endpoint)
        for endpoint in "ab"
    }
    key_a, key_b = (
        F.struct(priority, F.col(endpoint).alias("id"))
        for endpoint, priority in priorities.items()
    )
    candidates = graph.select(F.explode(F.array("a", "b")), F.least(key_a, key_b)).toDF(
        "node", "low"
    )
    return candidates.groupBy("node").agg(F.min("low")["id"].alias("label"))


def _contract_graph(graph: DataFrame, label_map: DataFrame) -> DataFrame:
    labelled = graph.join(label_map.toDF("a", "new_a"), "a").join(
        label_map.toDF("b", "new_b"), "b"
    )
    cross_edges = labelled.where(F.col("new_a") != F.col("new_b"))
    return _to_undirected_edges(
        cross_edges.select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
    )
