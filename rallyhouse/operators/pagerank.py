"""PageRank over weighted edges, by power iteration with reduced rank extrapolation (Sidi, 2008)."""

import itertools

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallyhouse.operators.hot_keys import HotKeys, find_hot_keys
from rallyhouse.operators.iteration import loop_over

DAMPING = 0.85
# Convergence threshold on the maximum relative change of any score in one iteration.
TOLERANCE = 1e-9
STEPS_PER_JOB = 8
# Extrapolation roughly halves the iteration count, but only plain power iteration is guaranteed
# to converge on every graph.
EXTRAPOLATED_JOBS = 16

# The change in score at each iteration of a job.
_DELTA_COLUMNS = [f"move{step}" for step in range(STEPS_PER_JOB)]
# Regularisation that keeps the system solvable when the deltas are nearly collinear.
_RIDGE = 1e-13


def pagerank(edges: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Compute the `score` of each `node` from edges of (`source`, `target`, positive `weight`).

    Dangling nodes distribute their score uniformly over all nodes. That only scales the solution,
    so the loop omits the term and normalises at the end. With no global sum between iterations,
    several iterations run as one job, with one shuffle each.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    score = F.col("score")
    target_node = F.col("target").alias("node")
    aggregates = _step_aggregates(damping)
    metrics = {
        "change": F.max(
            F.abs(_DELTA_COLUMNS[-1]) / F.greatest(score, F.lit(1 - damping))
        ),
        "total": F.sum(score),
        "products": F.array(
            *[
                F.sum(F.col(a) * F.col(b))
                for a in _DELTA_COLUMNS
                for b in _DELTA_COLUMNS
            ]
        ),
    }
    with loop_over(
        edges.select(F.col("source").alias("node"), "target", "weight")
    ) as loop:
        hot_keys = find_hot_keys(loop.rows, ["node"])
        nodes = loop.rows.select(
            F.explode(F.array("node", "target")).alias("node")
        ).distinct()
        transitions = loop.keep(
            loop.cut(_build_transition_edges(loop.rows, nodes, hot_keys, damping)),
            hot_keys.join_keys,
        )
        scores = nodes.withColumns(
            {"score": F.lit(1.0)} | dict.fromkeys(_DELTA_COLUMNS, F.lit(0.0))
        )
        for job in itertools.count():
            for _ in range(STEPS_PER_JOB):
                scores = (
                    transitions.join(hot_keys.copied(scores), hot_keys.join_keys)
                    .groupBy(target_node)
                    .agg(*aggregates)
                )
            scores, observed = loop.cut_and_measure(scores, **metrics)
            if (observed["change"] or 0) <= TOLERANCE:
                break
            if job < EXTRAPOLATED_JOBS:
                scores = scores.withColumn(
                    "score", _extrapolate_scores(observed["products"])
                )
        return loop.finish(
            scores.select("node", (score / observed["total"]).alias("score"))
        )


def _build_transition_edges(
    edges: DataFrame, nodes: DataFrame, hot_keys: HotKeys, damping: float
) -> DataFrame:
    """Return the damped transition probability (`share`) from each `node` to its `target`.

    Zero-weight self-loops preserve every node and its delta history across iterations.
    """
    out_weights = edges.groupBy("node").agg(F.sum("weight").alias("outgoing"))
    probability = (damping * F.col("weight") / F.col("outgoing")).alias("share")
    transitions = hot_keys.join(edges, out_weights).select(
        "node", "target", probability
    )
    self_loops = nodes.select(
        "node", F.col("node").alias("target"), F.lit(0.0).alias("share")
    )
    return hot_keys.scattered(transitions.unionByName(self_loops))


def _step_aggregates(damping: float) -> list[Column]:
    """Return the aggregates over a node's incoming edges: its new score and latest deltas."""

    def get_self_loop_value(column: str) -> Column:
        return F.max(F.when(F.col("node") == F.col("target"), F.col(column)))

    new_score = 1 - damping + F.sum(F.col("share") * F.col("score"))
    deltas = [
        *map(get_self_loop_value, _DELTA_COLUMNS[1:]),
        new_score - get_self_loop_value("score"),
    ]
    return [
        new_score.alias("score"),
        *[delta.alias(name) for name, delta in zip(_DELTA_COLUMNS, deltas)],
    ]


def _extrapolate_scores(dot_products: list[float]) -> Column:
    """Combine a job's iterates to minimise the residual, given the dot products of their deltas."""
    gram = np.reshape(dot_products, (STEPS_PER_JOB, STEPS_PER_JOB))
    weights = np.linalg.solve(
        gram + _RIDGE * np.diag(gram.diagonal()), np.ones(STEPS_PER_JOB)
    )
    coeffs = ((np.cumsum(weights) - weights) / weights.sum()).tolist()
    return F.col("score") - sum(
        F.col(name) * coeff for name, coeff in zip(_DELTA_COLUMNS, coeffs)
    )
