"""Rebuilds sets, games, score and server from the point winners, and repairs the zone's rows.

Each match is replayed from 0-0. Most hand-recorded matches are missing some points, and replaying
across such a gap would wrongly "repair" every valid row after it. The replay therefore stops at a
gap or an unknown winner, and resumes at the next recorded score that the following row confirms.
For the same reason, a recorded winner is overridden when the scores of three consecutive rows
agree that the other player won the point.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallyhouse.functions import scoreboard
from rallyhouse.functions.keys import FINGERPRINT_COLUMNS, fingerprint
from rallyhouse.functions.scoreboard import BOARD_FIELDS, BOARD_TYPE
from rallyhouse.functions.scores import POINTS_PER_GAME
from rallyhouse.functions.sides import is_side
from rallyhouse.operators.hot_keys import find_hot_keys
from rallyhouse.schemas import MATCH_COLUMNS, SCORE_COLUMNS
from rallyhouse.sources.scratch import materialize

# Point ids per segment (the `stretch` column). A task replays one segment at a time, and the
# closing scoreboard carries over to the next segment.
STRETCH_POINTS = 1024
# Validating a point needs the next two points; inferring the first server needs the next three.
_LOOK_AHEAD = POINTS_PER_GAME - 1

_SEGMENT_KEY = (*FINGERPRINT_COLUMNS, "stretch")
_REPLAYED_COLUMNS = (*SCORE_COLUMNS, "pt_winner")
_NOTES_TYPE = f"array<struct<point_id: int, board: {BOARD_TYPE}, winner: int>>"


def repair_scores(points: DataFrame) -> DataFrame:
    """Return every zone row with its replayed score and winner, and the originals in `recorded_*`.

    `status` is `confirmed`, `repaired` (see `repaired_columns`), or `unverified` if the replay
    does not reach the row, which then keeps its values. Only the scores are shuffled for the
    replay, and only the few unconfirmed points are joined back. The shuffled hash join streams
    the full rows, so a task never has to buffer or sort them.
    """
    point_id = F.col("point_id")
    finding = F.col("finding")
    has_valid_id = F.zeroifnull(point_id) >= 1
    segment_columns = fingerprint(MATCH_COLUMNS) | {
        "stretch": F.floor(point_id / STRETCH_POINTS)
    }
    findings = _compute_findings(
        points.where(has_valid_id).withColumns(segment_columns)
    )

    changes = [
        F.when(~F.equal_null(name, f"recorded_{name}"), name)
        for name in _REPLAYED_COLUMNS
    ]
    status = (
        F.when(~has_valid_id | ~finding["reached"], "unverified")
        .when(F.col("repaired_columns") == "", "confirmed")
        .otherwise("repaired")
    )
    return (
        points.withColumns(segment_columns)
        .join(findings.hint("shuffle_hash"), list(_SEGMENT_KEY), "left")
        .select(
            *points.columns, F.try_element_at("findings", point_id).alias("finding")
        )
        .withColumns(
            {name: F.coalesce(finding[name], name) for name in _REPLAYED_COLUMNS}
            | {f"recorded_{name}": F.col(name) for name in _REPLAYED_COLUMNS}
        )
        .withColumn("repaired_columns", F.concat_ws(",", *changes))
        .withColumn("status", status)
        .drop("finding")
    )


def _compute_findings(points: DataFrame) -> DataFrame:
    """Compute `findings` per segment: a map from each unconfirmed point id to its replayed values.

    All segments are first replayed in parallel, each from its own recorded score. A segment is
    replayed again if a different scoreboard carries over to it, until every segment's opening
    scoreboard matches the previous segment's closing one.
    """
    first_segment = F.floor((F.col("point_id") - _LOOK_AHEAD) / STRETCH_POINTS)
    with_overlap = points.withColumn(
        "stretch", F.explode(F.sequence(first_segment, "stretch"))
    )
    segments = find_hot_keys(with_overlap, _SEGMENT_KEY).in_one_shuffle(
        with_overlap, _split_into_segments
    )
    replay = _build_replayer()
    replayed = materialize(
        replay(segments.withColumn("opening", F.col("played")[0]["start"]))
    )
    finalized = replayed.where(F.isnull("played"))
    dependent = replayed.where(F.isnotnull("played"))
    while True:
        shifted = replayed.where(F.isnotnull("closing")).withColumn(
            "stretch", F.col("stretch") + 1
        )
        carryover = shifted.select(*_SEGMENT_KEY, F.col("closing").alias("handed"))
        stale = dependent.join(carryover, list(_SEGMENT_KEY)).where(
            ~F.equal_null("opening", "handed")
        )
        if stale.isEmpty():
            return finalized.unionByName(dependent).select(*_SEGMENT_KEY, "findings")
        replayed = materialize(replay(stale.withColumn("opening", F.col("handed"))))
        unchanged = dependent.join(replayed, list(_SEGMENT_KEY), "left_anti")
        dependent = materialize(unchanged.unionByName(replayed))


def _split_into_segments(points: DataFrame) -> DataFrame:
    """Collect each segment's points, sorted, into `played`. Later points are look-ahead only."""
    in_segment = F.floor(F.col("point_id") / STRETCH_POINTS) == F.col("stretch")
    sorted_points = F.sort_array(
        F.collect_list(F.struct("point_id", "winner", "start", "sound"))
    )
    segments = (
        _with_winner_and_start_board(_merge_point_versions(points))
        .where(in_segment)
        .groupBy(*_SEGMENT_KEY)
    )
    return segments.agg(sorted_points.alias("played"))


def _build_replayer() -> Callable[[DataFrame], DataFrame]:
    """Build a transform that replays segments from `opening` to produce `findings` and `closing`.

    `played` is retained only for segments that could inherit the previous segment's scoreboard.
    """

    def to_map_entry(entry: Column) -> Column:
        is_reached = entry["board"].isNotNull()
        score = scoreboard.score_columns(entry["board"])
        winner = F.when(is_reached, entry["winner"])
        return F.struct(
            entry["point_id"],
            _named_struct(reached=is_reached, **score, pt_winner=winner),
        )

    segment_points = F.col("played")
    outcome = _replay_segment(segment_points, F.col("opening"))
    columns = (
        F.map_from_entries(F.transform("outcome.notes", to_map_entry)).alias(
            "findings"
        ),
        F.col("outcome.board").alias("closing"),
        F.when(
            segment_points[0]["point_id"] % STRETCH_POINTS == 0, segment_points
        ).alias("played"),
    )
    return lambda df: df.withColumn("outcome", outcome).select(
        *_SEGMENT_KEY, "opening", *columns
    )


def _replay_segment(segment_points: Column, opening_board: Column) -> Column:
    """Replay a segment's points in order, recording the scoreboard before each unconfirmed one.

    The scoreboard is null if the replay does not reach the point. The result holds these entries
    in `notes`, and the next segment's `board` if the replay reaches the end of this segment.
    """

    def apply_point(state: Column, point: Column) -> Column:
        index = state["index"] + 1
        board = state["board"]
        entries = state["notes"]
        next_point = F.get(segment_points, index)
        is_last = point["point_id"] % STRETCH_POINTS == STRETCH_POINTS - 1
        can_continue = board.isNotNull() & (
            is_last | (next_point["point_id"] - 1 == point["point_id"])
        )
        next_board = F.when(
            can_continue, scoreboard.board_after_point(board, point["winner"])
        )
        is_confirmed = point["sound"] & (board == point["start"])
        entry = _named_struct(
            point_id=point["point_id"], board=board, winner=point["winner"]
        )
        return _named_struct(
            index=index,
            board=F.coalesce(next_board, next_point["start"]),
            notes=F.when(is_confirmed, entries).otherwise(
                F.array_append(entries, entry)
            ),
        )

    empty_entries = F.array().cast(_NOTES_TYPE)
    return F.aggregate(
        segment_points,
        _named_struct(index=F.lit(0), board=opening_board, notes=empty_entries),
        apply_point,
    )


def _merge_point_versions(points: DataFrame) -> DataFrame:
    """Merge each point's versions into one row, setting fields with conflicting values to null."""
    winner = F.when(is_side("pt_winner"), F.col("pt_winner"))
    fields = scoreboard.recorded_fields() | {"winner": winner}
    merged_fields = [
        F.when(F.min(name) == F.max(name), F.min(name)).alias(name) for name in fields
    ]
    versions = points.withColumns(fields).groupBy(*_SEGMENT_KEY, "point_id")
    return versions.agg(F.count("*").alias("versions"), *merged_fields)


def _with_winner_and_start_board(merged_points: DataFrame) -> DataFrame:
    """Resolve each point's `winner`, and add a `start` scoreboard if a replay can begin there.

    `sound` is true if the point has exactly one row and it records this scoreboard and winner.
    """
    window = Window.partitionBy(*_SEGMENT_KEY).orderBy("point_id")
    point_id, recorded, winner, implied_winner = map(
        F.col, ("point_id", "recorded", "winner", "shown")
    )

    def lead_if_consecutive(value: Column) -> Column:
        return F.when(
            F.lead(point_id).over(window) - 1 == point_id, F.lead(value).over(window)
        )

    def is_win_implied(side: int) -> Column:
        return recorded.isNotNull() & (
            scoreboard.board_after_win(recorded, side) == F.col("next")
        )

    has_full_board = ~F.greatest(*[F.isnull(name) for name in BOARD_FIELDS])
    should_override = implied_winner.isNotNull() & (
        winner.isNull() | lead_if_consecutive(implied_winner == winner)
    )
    first_game_server = F.when(point_id <= POINTS_PER_GAME, F.col("opener"))
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_server = F.round(F.avg(first_game_server).over(unbounded_window)).cast("int")
    initial_board = scoreboard.make_board(0, 0, 0, 0, 0, 0, 1, F.col("first_server"))
    is_match_start = (point_id == 1) & F.isnotnull("first_server")
    return (
        merged_points.withColumn(
            "recorded", F.when(has_full_board, F.struct(*BOARD_FIELDS))
        )
        .withColumns(
            {"next": lead_if_consecutive(recorded), "first_server": first_server}
        )
        .withColumn("shown", F.when(is_win_implied(1), 1).when(is_win_implied(2), 2))
        .withColumn("undisputed", (F.col("versions") == 1) & (implied_winner == winner))
        .withColumn("winner", F.when(should_override, implied_winner).otherwise(winner))
        .withColumn(
            "start",
            F.when(is_match_start, initial_board).when(
                implied_winner == winner, recorded
            ),
        )
        .withColumn("sound", F.col("undisputed") & (F.col("start") == recorded))
    )


def _named_struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])
