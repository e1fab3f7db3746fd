"""Predict a point's winner from its rally code.

This recovers the points that ingestion drops for a missing winner, and flags recorded winners
that contradict the code. The model is a lookup table of the server's win rate by rally ending.
Fine-grained estimates with few examples are smoothed towards the coarse-grained ones.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallyhouse.functions.rally import (
    FAULT_LETTERS,
    FORCED_ERROR,
    UNFORCED_ERROR,
    WINNER,
    played_rally,
    stroke_count,
)
from rallyhouse.functions.rates import column_totals
from rallyhouse.functions.sides import is_side, other_side, server_won
from rallyhouse.sources.scratch import write_and_reload

log = logging.getLogger(__name__)

# Weight of the coarser estimate in smoothing, as an equivalent number of examples.
PRIOR_WEIGHT = 2

_COARSE_FEATURES = ("ending", "last_hitter")
_FINE_FEATURES = (*_COARSE_FEATURES, "last_character", "written_parity")


@dataclass(frozen=True)
class WinnerForecast:
    """Raw points with their predicted winner, and the accuracy on the labelled ones."""

    points: DataFrame
    accuracy: float | None


def forecast_winners(
    zone_points: DataFrame, raw: DataFrame, model_path: str
) -> WinnerForecast:
    """Train on `zone_points`, save and reload the model, and score the raw points."""
    scored = predict(raw, write_and_reload(train(zone_points), model_path)).select(
        "match_id",
        "pt",
        "svr",
        "rally",
        "pt_winner",
        "server_win_chance",
        "predicted_winner",
    )
    is_correct = (F.col("predicted_winner") == F.col("pt_winner")).cast("int")
    accuracy = scored.where(is_side("pt_winner")).agg(F.avg(is_correct)).first()[0]
    log.info("accuracy on the delivery's labelled points: %s", accuracy)
    return WinnerForecast(scored, accuracy)


def train(points: DataFrame) -> DataFrame:
    """Compute `fine_chance` and `coarse_chance` for each combination of fine-grained features."""
    fine = (
        _with_features(points.where(is_side("pt_winner")))
        .groupBy(*_FINE_FEATURES)
        .agg(F.count("*").alias("examples"), F.count_if(server_won()).alias("won"))
    )
    coarse = fine.groupBy(*_COARSE_FEATURES).agg(*column_totals(["examples", "won"]))
    priors = coarse.select(
        *_COARSE_FEATURES, _smoothed_win_rate(F.lit(0.5)).alias("coarse_chance")
    )
    model = fine.join(priors, list(_COARSE_FEATURES))
    return model.withColumn("fine_chance", _smoothed_win_rate(F.col("coarse_chance")))


def predict(points: DataFrame, model: DataFrame) -> DataFrame:
    """Add `server_win_chance` and `predicted_winner`, dropping points without a server or rally."""
    win_prob = F.coalesce("fine_chance", "coarse_chance", F.lit(0.5))
    server = F.col("svr")
    winner = F.when(win_prob >= 0.5, server).otherwise(other_side(server))
    return (
        _with_features(points)
        .join(
            model.select(*_FINE_FEATURES, "fine_chance"), list(_FINE_FEATURES), "left"
        )
        .join(
            model.select(*_COARSE_FEATURES, "coarse_chance").distinct(),
            list(_COARSE_FEATURES),
            "left",
        )
        .withColumns({"server_win_chance": win_prob, "predicted_winner": winner})
        .select(*points.columns, "rally", "server_win_chance", "predicted_winner")
    )


def _with_features(points: DataFrame) -> DataFrame:
    """Add coarse features that ignore case and stray symbols, and fine ones from the raw code."""
    code = F.col("rally")
    raw_count = F.col("written_strokes")
    last_char = F.col("last_character")
    is_miscased = code.rlike("[A-Z]") & code.rlike("[0-9]")
    strokes = F.when(is_miscased, stroke_count(F.lower(code))).otherwise(raw_count)
    fallback_ending = F.regexp_extract(
        F.lower(code), f"([*@#sr{FAULT_LETTERS}])[^*@#a-z0-9]*+\\z", 1
    )
    features = {
        "ending": F.when(
            last_char.isin(WINNER, UNFORCED_ERROR, FORCED_ERROR), last_char
        ).otherwise(fallback_ending),
        # -1 for a serve-only rally, 0 for the returner and 1 for the server.
        "last_hitter": (strokes - 1) % 2,
        "written_parity": raw_count % 2,
    }
    return (
        points.withColumn("rally", played_rally())
        .where(is_side("svr") & code.isNotNull())
        .withColumn("written_strokes", stroke_count(code))
        .withColumn("last_character", F.substring(code, -1, 1))
        .withColumns(features)
    )


def _smoothed_win_rate(prior: Column) -> Column:
    return (F.col("won") + PRIOR_WEIGHT * prior) / (F.col("examples") + PRIOR_WEIGHT)
