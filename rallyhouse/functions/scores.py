"""Standard advantage scoring. A call such as `30-15` gives the server's score first."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rallyhouse.functions.lookups import look_up

POINTS_PER_GAME = 4
POINTS_PER_TIEBREAK = 7
GAMES_PER_SET = 6
LOVE_ALL = "0-0"
DEUCE = "40-40"
ADVANTAGE_IN = "AD-40"
ADVANTAGE_OUT = "40-AD"
_POINT_NAMES = ("0", "15", "30", "40")
_TIEBREAK_POINTS = "(?:0|[1-9][0-9]{0,3})"

# Maps the 18 calls of a game to (server, returner) point counts; every deuce is (3, 3).
GAME_CALLS = {
    f"{server}-{returner}": (won, lost)
    for won, server in enumerate(_POINT_NAMES)
    for lost, returner in enumerate(_POINT_NAMES)
} | {ADVANTAGE_IN: (4, 3), ADVANTAGE_OUT: (3, 4)}
_CALL_BY_POINTS = {points: call for call, points in GAME_CALLS.items()} | {
    (4, 4): DEUCE
}


def call_after(call: str, server_wins: bool) -> str | None:
    """Return the call after the next point, or None if that point ends the game."""
    won, lost = GAME_CALLS[call]
    return _CALL_BY_POINTS.get((won + 1, lost) if server_wins else (won, lost + 1))


GAME_POINTS = tuple(call for call in GAME_CALLS if call_after(call, True) is None)
BREAK_POINTS = tuple(call for call in GAME_CALLS if call_after(call, False) is None)


def in_tiebreak() -> Column:
    """Check whether the set is tied at six games all; false if either game count is null."""
    return F.col("gm1").eqNullSafe(GAMES_PER_SET) & F.col("gm2").eqNullSafe(
        GAMES_PER_SET
    )


def next_call(call: Column, server_wins: Column) -> Column:
    """Return the call before the next point: `0-0` after a game ends, null for an unknown call."""
    after_win = {score: call_after(score, True) or LOVE_ALL for score in GAME_CALLS}
    after_loss = {score: call_after(score, False) or LOVE_ALL for score in GAME_CALLS}
    return F.when(server_wins, look_up(after_win, call)).otherwise(
        look_up(after_loss, call)
    )


def call_to_points(call: Column, tiebreak: Column) -> tuple[Column, Column]:
    """Parse a call into (server, returner) point counts; both are null for an invalid call."""
    is_numeric = call.rlike(rf"\A{_TIEBREAK_POINTS}-{_TIEBREAK_POINTS}\z")

    def parse_points(side: int) -> Column:
        in_game = look_up(
            {score: points[side] for score, points in GAME_CALLS.items()}, call
        )
        return F.when(~tiebreak, in_game).when(
            is_numeric, F.get(F.split(call, "-"), side).cast("int")
        )

    return parse_points(0), parse_points(1)


def points_to_call(
    server_points: Column, returner_points: Column, tiebreak: Column
) -> Column:
    """Format server and returner point counts as a call; the inverse of `call_to_points`."""
    labels = F.lit([*_POINT_NAMES, "AD"])

    def format_points(points: Column) -> Column:
        return F.when(tiebreak, points.cast("string")).otherwise(F.get(labels, points))

    return F.concat(
        format_points(server_points), F.lit("-"), format_points(returner_points)
    )
