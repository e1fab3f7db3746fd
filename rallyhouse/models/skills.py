"""Estimate serve and return skills, adjusted for opponent strength.

The server wins a point with probability logistic(base + serve skill - returner's return skill).
The fit minimises the log loss plus `L2_PENALTY` times the sum of squared skills; the base
(intercept) is not penalised. Points are pre-aggregated by server and returner to avoid rescans.

The parameters are the nodes of a graph: each server's log odds, each returner's offset, and the
base, towards which the penalty shrinks all servers. Each job linearises the loss and alternates
over-relaxed Newton steps between the servers and the other nodes (Young, 1954). The skills stay
in a DataFrame throughout.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallyhouse.analytics.selections import attributed_points
from rallyhouse.functions.rates import total
from rallyhouse.functions.sides import server_won
from rallyhouse.operators.hot_keys import HotKeys, find_hot_keys
from rallyhouse.operators.iteration import IterationContext, loop_over

L2_PENALTY = 10.0
# The fit has converged when no skill's estimated remaining error exceeds this.
TOLERANCE = 1e-7
ITERATIONS_PER_JOB = 16

# A node id is one of these prefixes, followed by the player's name.
_SERVER, _RETURNER, _BASE = "s", "r", "b"
# Trust region radius around the point where the loss was linearised.
_MAX_STEP_SIZE = 1.0


def estimate_player_skills(points: DataFrame) -> DataFrame:
    """Estimate each player's serve and return win probabilities against a neutral opponent.

    Both are null if servers won every point or none, as no finite intercept fits that.
    """
    matchups = attributed_points(points).groupBy(
        F.concat(F.lit(_SERVER), "server").alias("node"),
        F.concat(F.lit(_RETURNER), "returner").alias("rival"),
    )
    matchups = matchups.agg(
        F.count("*").alias("points"), F.count_if(server_won()).alias("won")
    )
    with loop_over(matchups) as loop:
        endpoints = loop.rows.select(
            F.explode(F.array("node", "rival")).alias("node"), "points"
        )
        nodes = loop.cut(endpoints.groupBy("node").agg(F.sum("points").alias("points")))
        played, won = loop.rows.agg(total("points"), total("won")).first()
        base, fitted = None, nodes.withColumn("value", F.lit(None).cast("double"))
        if 0 < won < played:
            values = _fit(loop, nodes, won / played)
            base = values.where(F.col("node") == _BASE).first().value
            fitted = nodes.join(values, "node")
        return loop.finish(
            _compute_win_probabilities(fitted, F.lit(base).cast("double"))
        )


def _compute_win_probabilities(nodes: DataFrame, base: Column) -> DataFrame:
    is_server = F.col("node").startswith(_SERVER)
    value = F.col("value")
    name = F.substr("node", F.lit(2)).alias("player_name")
    return nodes.groupBy(name).agg(
        total(F.when(is_server, F.col("points"))).alias("serve_points"),
        total(F.when(~is_server, F.col("points"))).alias("return_points"),
        _logistic(F.nvl(F.max(F.when(is_server, value)), base)).alias("serve_chance"),
        _logistic(-base - F.zeroifnull(F.max(F.when(~is_server, value)))).alias(
            "return_chance"
        ),
    )


def _fit(loop: IterationContext, nodes: DataFrame, serve_rate: float) -> DataFrame:
    """Iterate to convergence and return the fitted `value` of each `node`."""
    node = F.col("node")
    value = F.col("value")
    previous = F.col("earlier")
    base = nodes.sparkSession.range(1).select(F.lit(_BASE))
    initial_value = F.when(node.startswith(_RETURNER), 0).otherwise(
        -math.log(1 / serve_rate - 1)
    )
    values = nodes.select("node").union(base).withColumn("value", initial_value)
    endpoints = loop.rows.select(F.explode(F.array("node", "rival")).alias("node"))
    base_endpoints = nodes.where(node.startswith(_SERVER)).select(F.lit(_BASE))
    hot_keys = find_hot_keys(endpoints.union(base_endpoints), ["node"])
    relaxation = _relaxation_factor(nodes, serve_rate)
    updates = [
        _alternating_update(update_servers, relaxation)
        for update_servers in (True, False)
    ]
    clamped = F.greatest(
        previous - _MAX_STEP_SIZE, F.least(value, previous + _MAX_STEP_SIZE)
    )
    previous_delta = 0.0
    while True:
        terms = loop.keep(
            loop.cut(
                hot_keys.scattered(_build_newton_terms(loop.rows, values, hot_keys))
            ),
            hot_keys.join_keys,
        )
        updated = values
        for iteration in range(ITERATIONS_PER_JOB):
            messages = terms.join(hot_keys.copied(updated), hot_keys.join_keys)
            updated = messages.groupBy(F.col("target").alias("node")).agg(
                updates[iteration % 2]
            )
        updated = updated.join(values.toDF("node", "earlier"), "node").withColumn(
            "value", clamped
        )
        stored, metrics = loop.cut_and_measure(
            updated, move=F.max(F.abs(value - previous))
        )
        loop.release()
        values = stored.select("node", "value")
        delta = metrics["move"]
        # Assuming geometric decay, the remaining steps sum to delta^2 / (previous_delta - delta).
        if delta * delta <= TOLERANCE * max(previous_delta - delta, TOLERANCE / 1000):
            return values
        previous_delta = delta


def _relaxation_factor(nodes: DataFrame, serve_rate: float) -> float:
    """Return the over-relaxation factor, which grows as the data outweighs the penalty."""
    curvature = F.col("points") * serve_rate * (1 - serve_rate) + 2 * L2_PENALTY
    (penalty_share,) = nodes.agg(
        F.sum(F.col("points") * 2 * L2_PENALTY / curvature) / F.sum("points")
    ).first()
    return 2 / (1 + math.sqrt(penalty_share))


def _build_newton_terms(
    matchups: DataFrame, values: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Build the Newton equations at `values`, as the terms each `node` contributes to a `target`.

    For each target: sum(`curve`) * target value = sum(`pull` - `coupling` * node value).
    """
    node = F.col("node")
    swapped = {"node": "rival", "rival": "node"}
    rated = hot_keys.join(matchups, values.toDF("node", "odds"))
    rated = hot_keys.join(
        rated.withColumns({new: F.col(old) for new, old in swapped.items()}), values
    )
    log_odds = F.col("odds") + F.col("value")
    expected = F.col("points") * _logistic(log_odds)
    curvature = expected * _logistic(-log_odds)

    def build_symmetric_terms(
        df: DataFrame, other: Column, *terms: Column | float
    ) -> DataFrame:
        endpoints = F.explode(F.create_map(node, other, other, node))
        return df.select(endpoints, *map(F.lit, terms))

    diagonal_penalty = F.when(node.startswith(_RETURNER), 2 * L2_PENALTY).otherwise(0.0)
    servers = values.where(node.startswith(_SERVER))
    parts = [
        build_symmetric_terms(
            rated,
            F.col("rival"),
            curvature,
            curvature,
            curvature * log_odds + F.col("won") - expected,
        ),
        build_symmetric_terms(
            servers, F.lit(_BASE), 2 * L2_PENALTY, -2 * L2_PENALTY, 0.0
        ),
        values.select(
            node, node.alias("target"), diagonal_penalty, F.lit(0.0), F.lit(0.0)
        ),
    ]
    return reduce(DataFrame.union, parts).toDF(
        "node", "target", "curve", "coupling", "pull"
    )


def _alternating_update(update_servers: bool, relaxation: float) -> Column:
    """Aggregate a target's terms into its next value, updating only servers or only non-servers."""
    value, target = F.col("value"), F.col("target")
    current = F.sum(F.when(F.col("node") == target, value))
    solution = F.sum(F.col("pull") - F.col("coupling") * value) / F.sum("curve")
    step_size = F.when(
        target.startswith(_SERVER) == update_servers, relaxation
    ).otherwise(0.0)
    return (current + step_size * (solution - current)).alias("value")


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
