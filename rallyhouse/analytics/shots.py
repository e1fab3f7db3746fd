"""Stroke analytics: the shot fact table, rally lengths, outcomes and frequent patterns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallyhouse.analytics.selections import attributed_points, decided_points
from rallyhouse.functions import rally
from rallyhouse.functions.keys import match_key
from rallyhouse.functions.rates import conditional_counts, percent
from rallyhouse.functions.rounds import season
from rallyhouse.functions.sides import has_both_names, is_side, other_side, server_won
from rallyhouse.operators.ranking import top_n_per_group
from rallyhouse.sources.parquet_table import ParquetTable


def explode_shots(points: DataFrame) -> DataFrame:
    """Return one row per stroke after the serve, with its hitter, direction and ending."""
    rallies = points.where(has_both_names()).select(
        match_key().alias("match_key"),
        "point_id",
        rally.serve_number().alias("serve_no"),
        F.when(is_side("svr"), F.col("svr")).alias("svr"),
        season(),
        rally.played_rally().alias("rally"),
    )
    strokes = _explode_with_stroke_no(
        rallies, rally.marked_strokes(F.col("rally")), "marked"
    )
    server = F.col("svr")
    return strokes.select(
        "match_key",
        "point_id",
        "serve_no",
        "stroke_no",
        F.substring("marked", 1, 1).alias("stroke"),
        _by_hitter(server, other_side(server)).alias("hitter_id"),
        _extract_first_marker("123").cast("int").alias("direction"),
        F.col("marked").contains(rally.APPROACH).alias("is_approach"),
        _extract_first_marker(
            rally.WINNER + rally.UNFORCED_ERROR + rally.FORCED_ERROR
        ).alias("ending"),
        "year",
    )


def build_shot_fact(points: DataFrame, path: str) -> ParquetTable:
    """Overwrite the table with `explode_shots` output, partitioned by year, without a shuffle."""
    shots = explode_shots(points)
    table = ParquetTable(points.sparkSession, path, shots.schema, ("year",))
    table.overwrite(shots)
    return table


def rally_lengths(points: DataFrame) -> DataFrame:
    """Count points and server wins per season, serve number and rally length."""
    code = rally.played_rally()
    serve_no = rally.serve_number()
    stroke_count = rally.stroke_count(code)
    window = Window.partitionBy("year", "serve_no")
    cumulative_points = F.sum("points").over(window.orderBy("strokes"))
    return (
        decided_points(points)
        .where(code.isNotNull())
        .groupBy("year", serve_no.alias("serve_no"), stroke_count.alias("strokes"))
        .agg(*conditional_counts({"points": F.lit(True), "server_won": server_won()}))
        .withColumn("server_win_rate", percent("server_won", "points"))
        .withColumn(
            "cumulative_pct", percent(cumulative_points, F.sum("points").over(window))
        )
    )


def stroke_outcomes(points: DataFrame) -> DataFrame:
    """Count strokes, winners and errors per player and stroke type."""
    rallies = _with_stroke_letters(points).withColumn("strokes", F.length("letters"))
    strokes = _explode_with_stroke_no(
        rallies, F.split(F.nullif("letters", F.lit("")), ""), "stroke"
    )
    ending = F.when(F.col("stroke_no") == F.col("strokes"), F.col("last_character"))
    conditions = {
        "strokes_hit": F.lit(True),
        "winners": ending == rally.WINNER,
        "unforced_errors": ending == rally.UNFORCED_ERROR,
        "forced_errors": ending == rally.FORCED_ERROR,
    }
    return strokes.groupBy(_hitter_name(), "stroke").agg(
        *conditional_counts(conditions)
    )


def top_stroke_patterns(
    points: DataFrame, ngram_size: int = 3, top_n: int = 5
) -> DataFrame:
    """Rank each player's most frequent stroke n-grams, attributed to the first stroke's hitter."""
    ngrams = rally.letter_ngrams(F.col("letters"), ngram_size)
    hitter_won = _by_hitter(server_won(), ~server_won())
    patterns = (
        _explode_with_stroke_no(_with_stroke_letters(points), ngrams, "pattern")
        .groupBy(_hitter_name(), "pattern")
        .agg(
            *conditional_counts(
                {"occurrences": F.lit(True), "in_points_won": hitter_won}
            )
        )
    )
    ranked = top_n_per_group(
        patterns, ["player_name"], [F.desc("occurrences"), "pattern"], top_n
    )
    return ranked.select(
        "player_name", "place", "pattern", "occurrences", "in_points_won"
    )


def _with_stroke_letters(points: DataFrame) -> DataFrame:
    code = rally.played_rally()
    return attributed_points(points).withColumns(
        {
            "letters": rally.stroke_letters(code),
            "last_character": F.substring(code, -1, 1),
        }
    )


def _explode_with_stroke_no(
    rallies: DataFrame, array_col: Column, output_col: str
) -> DataFrame:
    """Explode `array_col` into `output_col`, with each element's 1-based index in `stroke_no`."""
    exploded = rallies.select(
        "*", F.posexplode(array_col).alias("stroke_no", output_col)
    )
    return exploded.withColumn("stroke_no", F.col("stroke_no") + 1)


def _by_hitter(server_value: Column, returner_value: Column) -> Column:
    return F.when(rally.hit_by_server(F.col("stroke_no")), server_value).otherwise(
        returner_value
    )


def _hitter_name() -> Column:
    return _by_hitter(F.col("server"), F.col("returner")).alias("player_name")


def _extract_first_marker(markers: str) -> Column:
    return F.regexp_substr("marked", F.lit(f"[{markers}]"))
