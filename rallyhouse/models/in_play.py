"""Predict player 1's match win probability from the score, trained on earlier seasons."""

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallyhouse.analytics.matches import match_results
from rallyhouse.analytics.selections import scored_points
from rallyhouse.functions.rates import total
from rallyhouse.functions.rounds import LATEST_SEASON, is_since_season
from rallyhouse.functions.scores import GAMES_PER_SET, in_tiebreak, call_to_points
from rallyhouse.functions.sides import by_side
from rallyhouse.operators.joins import join_null_safe
from rallyhouse.schemas import BOOLEAN, LONG, MATCH_COLUMNS, schema_of
from rallyhouse.sources.literals import create_literal_table
from rallyhouse.sources.scratch import materialize

log = logging.getLogger(__name__)

SCORE_INPUT_COLUMNS = ("set1", "set2", "gm1", "gm2", "pts", "svr")
# All points in a match share one label, so the effective sample size is far below the row count.
REGULARISATION = 0.01


@dataclass(frozen=True)
class InPlayForecast:
    """Held-out points with their `win_chance`, and the model and baseline mean squared errors."""

    points: DataFrame
    model_error: float | None
    baseline_error: float | None


def forecast_season(
    points: DataFrame, model_path: str, season: int = LATEST_SEASON
) -> InPlayForecast:
    """Train on the points before `season`, save and reload the model, and score the rest.

    The baseline uses only player 1's historical win rate at the same set and game lead.
    """
    outcome = (F.col("winner") == 1).alias("player1_won")
    outcomes = materialize(match_results(points).select(*MATCH_COLUMNS, outcome))
    valid_points = scored_points(points).dropna(subset=["set1", "set2", "gm1", "gm2"])
    examples = join_null_safe(valid_points, outcomes, MATCH_COLUMNS, "inner")
    is_held_out = is_since_season(season)
    by_score = examples.groupBy(
        is_held_out.alias("later"), *SCORE_INPUT_COLUMNS, "player1_won"
    )
    score_counts = materialize(by_score.count())
    training = score_counts.where(~F.col("later"))
    held_out = score_counts.where("later")

    train(training).save(model_path)
    model = LogisticRegressionModel.load(model_path)
    errors = _compute_mean_squared_errors(
        with_win_probability(held_out, model), training
    )
    log.info("mean squared error from %d on: model %s, baseline %s", season, *errors)
    scored = with_win_probability(examples.where(is_held_out), model)
    scored = scored.select(*MATCH_COLUMNS, "point_id", "player1_won", "win_chance")
    return InPlayForecast(scored, *errors)


def train(score_counts: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression of `player1_won` on the score, weighted by the point `count`."""
    # A prior of one win and one loss at a null score keeps the fit finite if a class is missing.
    prior = create_literal_table(
        score_counts.sparkSession,
        [(True, 1), (False, 1)],
        schema_of(player1_won=BOOLEAN, count=LONG),
    )
    examples = score_counts.unionByName(prior, allowMissingColumns=True).select(
        _build_features().alias("features"),
        F.col("player1_won").cast("double").alias("label"),
        "count",
    )
    return LogisticRegression(weightCol="count", regParam=REGULARISATION).fit(examples)


def with_win_probability(df: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add player 1's `win_chance` to a DataFrame that has the `SCORE_INPUT_COLUMNS`."""
    scored = model.transform(df.withColumn("features", _build_features()))
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias("win_chance")
    )


def _build_features() -> Column:
    """Build a vector of player 1's leads and their interactions with set and match progress."""

    def clamp(value: Column, limit: int) -> Column:
        return F.greatest(F.lit(-limit), F.least(F.zeroifnull(value), F.lit(limit)))

    serve_sign = F.zeroifnull(by_side(F.col("svr"), F.lit(1), F.lit(-1)))
    server_points, returner_points = call_to_points(F.col("pts"), in_tiebreak())
    set_lead = clamp(_lead("set"), 2)
    game_lead = clamp(_lead("gm"), GAMES_PER_SET)
    point_lead = clamp((server_points - returner_points) * serve_sign, GAMES_PER_SET)
    set_progress = clamp(F.greatest("gm1", "gm2"), GAMES_PER_SET) / GAMES_PER_SET
    match_progress = clamp(F.least("set1", "set2"), 1)
    in_set_features = [game_lead, point_lead, serve_sign]
    interactions = [
        lead * stage
        for lead in in_set_features
        for stage in (set_progress, match_progress)
    ]
    return array_to_vector(F.array(set_lead, *in_set_features, *interactions))


def _lead(prefix: str) -> Column:
    return F.col(f"{prefix}1").cast("long") - F.col(f"{prefix}2")


def _compute_mean_squared_errors(
    scored: DataFrame, training: DataFrame
) -> tuple[float | None, float | None]:
    leads = {"set_lead": _lead("set"), "game_lead": _lead("gm")}
    outcome = F.col("player1_won").cast("int")
    count = F.col("count")
    smoothed_win_rate = ((total(count * outcome) + 1) / (total(count) + 2)).alias(
        "baseline"
    )
    baseline = training.withColumns(leads).groupBy(*leads).agg(smoothed_win_rate)
    with_baseline = scored.withColumns(leads).join(baseline, list(leads), "left")
    forecasts = F.col("win_chance"), F.coalesce("baseline", F.lit(0.5))
    errors = [F.sum(count * (prob - outcome) ** 2) / F.sum(count) for prob in forecasts]
    return tuple(with_baseline.agg(*errors).first())
