"""k-means clustering whose error never exceeds that of quantile binning on any single feature."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rallyhouse.operators.iteration import loop_over
from rallyhouse.operators.ordered_groups import build_ordered_groups
from rallyhouse.schemas import DOUBLE, INT, schema_of
from rallyhouse.sources.literals import create_literal_table

# A run has converged once at most this fraction of the rows would change cluster.
CONVERGENCE_THRESHOLD = 0.002

Centroids = list[list[float]]
_CENTROIDS_TYPE = ArrayType(ArrayType(DOUBLE))
_STEP_SCHEMA = schema_of(start=INT, centres=_CENTROIDS_TYPE, former=_CENTROIDS_TYPE)


def assign_clusters(
    df: DataFrame, key: str, features: Sequence[str], k: int
) -> DataFrame:
    """Add a `cluster_id` in [0, `k`) by clustering on the standardised features.

    Lloyd's algorithm runs once per feature, initialised from that feature's `k` quantile groups,
    and the best result is kept. An iteration never increases the squared error, which gives a
    bound that random initialisation cannot. All runs share one aggregation per iteration.
    """
    with loop_over(df) as loop:
        if not loop.size:
            return loop.finish(loop.rows.withColumn("cluster_id", F.lit(0)))
        points = loop.rows.withColumn(
            "_vector", _standardise_features(loop.rows, features)
        )
        initial_groups = loop.cut(
            _assign_quantile_groups(points.select(key, "_vector"), key, k, loop.size)
        )
        centroids = _fit_best_centroids(
            loop.keep(initial_groups, [key]), k, len(features), loop.size
        )
        assigned = points.withColumn(
            "cluster_id", _nearest_centroid(F.lit(centroids), k, len(features))
        )
        return loop.finish(assigned.drop("_vector"))


def _standardise_features(df: DataFrame, features: Sequence[str]) -> Column:
    """Return an array of the features scaled to unit variance. Constant features become 0."""
    stddev_exprs = [
        F.when(F.min(name) < F.max(name), F.stddev_pop(name)) for name in features
    ]
    stddevs = zip(features, df.agg(*stddev_exprs).first())
    return F.array(
        *[F.col(name) / stddev if stddev else F.lit(0.0) for name, stddev in stddevs]
    )


def _assign_quantile_groups(
    points: DataFrame, key: str, k: int, row_count: int
) -> DataFrame:
    by_feature = points.select("*", F.posexplode("_vector").alias("start", "value"))
    ranked = (
        build_ordered_groups(by_feature, ["start"], ["value", key])
        .with_position("position")
        .rows
    )
    group = F.floor((F.col("position") - 1) * k / row_count)
    return ranked.select(key, "start", "_vector", group.alias("group"))


def _fit_best_centroids(
    initial_groups: DataFrame, k: int, dimensions: int, row_count: int
) -> Centroids:
    """Iterate all runs to convergence and return the centroids with the lowest squared error."""
    values = [F.col("_vector")[index] for index in range(dimensions)]
    nearest, prev_nearest = (
        _nearest_centroid(F.col(c), k, dimensions) for c in ("centres", "former")
    )
    mean = F.array(*map(F.avg, values)).alias("mean")
    error = (F.count("*") * sum(map(F.var_pop, values))).alias("error")
    num_reassigned = F.count_if(
        ~F.col("group").eqNullSafe(F.col("former_group"))
    ).alias("moved")

    def collect_cluster_stats(
        assigned: DataFrame, *metrics: Column
    ) -> dict[int, list[Row]]:
        stats = sorted(
            assigned.groupBy("start", "group").agg(mean, error, *metrics).collect()
        )
        return {run: [row for row in stats if row.start == run] for run, *_ in stats}

    clusters, prev_centroids, converged = collect_cluster_stats(initial_groups), {}, []
    while clusters:
        centroids = {run: [row.mean for row in rows] for run, rows in clusters.items()}
        run_states = [
            (run, centroids[run], prev_centroids.get(run)) for run in centroids
        ]
        state_df = F.broadcast(
            create_literal_table(initial_groups.sparkSession, run_states, _STEP_SCHEMA)
        )
        assignments = {"group": nearest, "former_group": prev_nearest}
        next_clusters = collect_cluster_stats(
            initial_groups.join(state_df, "start").withColumns(assignments),
            num_reassigned,
        )
        for run in centroids:
            if (
                sum(row.moved for row in next_clusters[run])
                <= CONVERGENCE_THRESHOLD * row_count
            ):
                converged.append(
                    (
                        sum(row.error for row in clusters[run]),
                        sorted(prev_centroids[run]),
                    )
                )
                del next_clusters[run]
        clusters, prev_centroids = next_clusters, centroids
    return min(converged)[1]


def _nearest_centroid(centroids: Column, k: int, dimensions: int) -> Column:
    """Return the index of the centroid nearest to `_vector`, unrolled to allow code generation."""
    vector = F.col("_vector")

    def squared_distance(centroid: Column) -> Column:
        return sum(
            (vector[index] - centroid[index]) ** 2 for index in range(dimensions)
        )

    distances = F.array(
        *[squared_distance(F.get(centroids, index)) for index in range(k)]
    )
    return F.array_position(distances, F.array_min(distances)).cast("int") - 1
