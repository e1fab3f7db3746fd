"""Match score state as a single struct, with the state transitions for each point.

A board contains `set1`, `set2`, `gm1`, `gm2`, each player's points in the game (`won1`, `won2`),
`gm_no`, and `opener`, the side that served the game's first point.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rallyhouse.functions.scores import (
    GAMES_PER_SET,
    POINTS_PER_GAME,
    POINTS_PER_TIEBREAK,
    points_to_call,
    in_tiebreak,
    call_to_points,
)
from rallyhouse.functions.sides import by_side, is_side

BOARD_FIELDS = ("set1", "set2", "gm1", "gm2", "won1", "won2", "gm_no", "opener")
BOARD_TYPE = f"struct<{', '.join(f'{name}: int' for name in BOARD_FIELDS)}>"


def make_board(*values: Column | int) -> Column:
    """Build a board struct from values given in `BOARD_FIELDS` order."""
    return F.struct(
        *[F.lit(v).alias(name) for name, v in zip(BOARD_FIELDS, values, strict=True)]
    )


def recorded_fields() -> dict[str, Column]:
    """Derive the board fields from a raw zone row. Fields that cannot be parsed are null."""
    server = F.when(is_side("svr"), F.col("svr"))
    server_points, returner_points = call_to_points(F.col("pts"), in_tiebreak())
    fields = {name: F.col(name) for name in BOARD_FIELDS}
    return fields | {
        "won1": by_side(server, server_points, returner_points),
        "won2": by_side(server, returner_points, server_points),
        "opener": _apply_serve_changes(
            server, server_points + returner_points, in_tiebreak()
        ),
    }


def score_columns(board: Column) -> dict[str, Column]:
    """Convert a board to the raw zone's score columns; the inverse of `recorded_fields`."""
    won1 = board["won1"]
    won2 = board["won2"]
    tiebreak = _is_tiebreak(board)
    server = _apply_serve_changes(board["opener"], won1 + won2, tiebreak)
    return {name: board[name] for name in ("set1", "set2", "gm1", "gm2")} | {
        "pts": by_side(
            server,
            points_to_call(won1, won2, tiebreak),
            points_to_call(won2, won1, tiebreak),
        ),
        "gm_no": board["gm_no"],
        "svr": server,
    }


def board_after_point(board: Column, winner: Column) -> Column:
    """Return the board after `winner` wins the next point, or null if `winner` is not 1 or 2."""
    return by_side(winner, board_after_win(board, 1), board_after_win(board, 2))


def board_after_win(board: Column, side: int) -> Column:
    """Return the board after the given side wins the next point."""
    state = {name: board[name] for name in BOARD_FIELDS}
    sets = f"set{side}"
    games = f"gm{side}"
    points = f"won{side}"
    opp_games = f"gm{3 - side}"
    opp_points = f"won{3 - side}"
    tiebreak = _is_tiebreak(board)

    def update_board(updates: dict[str, Column | int]) -> Column:
        return make_board(*(state | updates).values())

    def increment(name: str) -> Column:
        return F.try_add(state[name], F.lit(1))

    points_to_win = F.when(tiebreak, POINTS_PER_TIEBREAK).otherwise(POINTS_PER_GAME)
    wins_game = (state[points] >= points_to_win - 1) & (
        state[points] > state[opp_points]
    )
    wins_set = tiebreak | (
        (state[games] >= GAMES_PER_SET - 1) & (state[games] > state[opp_games])
    )
    back_to_deuce = (state[opp_points] == POINTS_PER_GAME) & ~tiebreak
    new_game = {
        "won1": 0,
        "won2": 0,
        "gm_no": increment("gm_no"),
        "opener": 3 - state["opener"],
    }
    after_set = update_board(new_game | {sets: increment(sets), "gm1": 0, "gm2": 0})
    after_game = update_board(new_game | {games: increment(games)})
    return (
        F.when(wins_game, F.when(wins_set, after_set).otherwise(after_game))
        .when(back_to_deuce, update_board({opp_points: POINTS_PER_GAME - 1}))
        .otherwise(update_board({points: state[points] + 1}))
    )


def _is_tiebreak(board: Column) -> Column:
    return (board["gm1"] == GAMES_PER_SET) & (board["gm2"] == GAMES_PER_SET)


def _apply_serve_changes(
    side: Column, points_played: Column, tiebreak: Column
) -> Column:
    """Switch the serving side in a tiebreak after the first point and then every two points."""
    return F.when(tiebreak & (points_played % 4).isin(1, 2), 3 - side).otherwise(side)
