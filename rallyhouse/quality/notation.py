"""Validates rally codes against the shot notation grammar.

A code is `S` or `R` alone, or a serve (lets, a direction, an optional `+`) followed by a fault, by
an ending, or by strokes and then an ending. A stroke is a letter with optional marks, direction
and depth, in that order; the last stroke may also have a miss type.

A regex check filters out the valid codes, so only suspect points are tokenised. Each symbol's
validity depends only on the previous symbol, so every error in a code is found, not just the first.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallyhouse.functions.lookups import look_up
from rallyhouse.functions.rally import FAULT_LETTERS, STROKE_LETTERS

_SERVE_PATTERN = r"c*+[0456]\+?"
_STROKES_PATTERN = f"(?:[{STROKE_LETTERS}][-+=;]*+[123]?[789]?)++"
_VALID_FAULT_PATTERN = rf"\A{_SERVE_PATTERN}[{FAULT_LETTERS}]\z"
_VALID_POINT_PATTERN = (
    rf"\A(?:[SR]|{_SERVE_PATTERN}(?:[*#]|{_STROKES_PATTERN}(?:\*|[nwdx]?[@#])))\z"
)

_SERVE_SYMBOLS = ("serve_direction", "serve_volley")
_STROKE_SYMBOLS = ("stroke", "mark", "direction", "depth")
# Maps each symbol to its characters and the symbols allowed directly before it.
_GRAMMAR = {
    "unseen_point": ("", ("start",)),
    "let": ("c", ("start", "let")),
    "serve_direction": ("0456", ("start", "let")),
    "serve_volley": ("+", ("serve_direction",)),
    "fault": (FAULT_LETTERS, _SERVE_SYMBOLS),
    "stroke": (STROKE_LETTERS, (*_SERVE_SYMBOLS, *_STROKE_SYMBOLS)),
    "mark": ("+-=;", ("stroke", "mark")),
    "direction": ("123", ("stroke", "mark")),
    "depth": ("789", ("stroke", "mark", "direction")),
    "miss": ("nwdx", _STROKE_SYMBOLS),
    "winner": ("*", (*_SERVE_SYMBOLS, *_STROKE_SYMBOLS)),
    "forced_error": ("#", (*_SERVE_SYMBOLS, *_STROKE_SYMBOLS, "miss")),
    "unforced_error": ("@", (*_STROKE_SYMBOLS, "miss")),
}
_ENDING_SYMBOLS = ("unseen_point", "fault", "winner", "forced_error", "unforced_error")
# `+` and the miss letters map to different symbols before and after the first stroke.
_RALLY_SYMBOL_BY_CHAR = {
    char: name for name, (chars, _) in _GRAMMAR.items() for char in chars
}
_SERVE_SYMBOL_BY_CHAR = _RALLY_SYMBOL_BY_CHAR | {
    c: name for name in ("serve_volley", "fault") for c in _GRAMMAR[name][0]
}
_ALLOWED_TRANSITIONS = [
    f"{previous} {name}"
    for name, (_, predecessors) in _GRAMMAR.items()
    for previous in predecessors
]


def is_valid_code(code: Column) -> Column:
    """Return whether the whole code follows the notation."""
    return code.rlike(_VALID_POINT_PATTERN) | code.rlike(_VALID_FAULT_PATTERN)


def find_notation_errors(raw: DataFrame) -> DataFrame:
    """Return one row per error in a delivered point's codes; `copies` counts the affected rows.

    `position` is 1-based and `found` is the character at that position. A missing ending is
    reported one past the last character. Both are null for a mismatch between the two serves.
    """
    first_serve = F.col("first_srv")
    second_serve = F.col("second_srv")
    is_suspect = (
        ~is_valid_code(first_serve)
        | ~is_valid_code(second_serve)
        | _serve_mismatch().isNotNull()
    )
    points = (
        raw.where(is_suspect)
        .groupBy("match_id", "pt", "first_srv", "second_srv")
        .agg(F.count("*").alias("copies"))
    )
    code = F.col("code")
    serves = (
        points.select(
            "*",
            F.posexplode(F.array(first_serve, second_serve)).alias("serve_no", "code"),
        )
        .withColumn("serve_no", F.col("serve_no") + 1)
        .withColumn(
            "first_stroke", F.regexp_instr(code, F.lit(f"(?i)[{STROKE_LETTERS}]"))
        )
        .withColumn("unseen", code.rlike(r"\A[^A-Za-z0-9]*+[SR][^A-Za-z0-9]*+\z"))
        .withColumn("characters", _tokenise(code))
        .withColumn(
            "symbols", F.filter("characters", lambda token: token["symbol"].isNotNull())
        )
    )
    return (
        serves.select("*", F.inline(_code_errors(code)))
        .where(F.isnotnull("kind"))
        .select(
            "match_id", "pt", "serve_no", "code", "position", "found", "kind", "copies"
        )
    )


def _serve_mismatch() -> Column:
    first_serve = F.col("first_srv")
    has_second = F.isnotnull("second_srv")
    return (
        F.when(has_second & first_serve.isNull(), "second_serve_without_first")
        .when(
            has_second & first_serve.rlike(_VALID_POINT_PATTERN),
            "second_serve_without_fault",
        )
        .when(
            ~has_second & first_serve.rlike(_VALID_FAULT_PATTERN),
            "missing_second_serve",
        )
    )


def _tokenise(code: Column) -> Column:
    """Return one token per character, with its position and symbol (null if unknown)."""

    def to_token(char: Column, index: Column) -> Column:
        lower_char = F.translate(char, string.ascii_uppercase, string.ascii_lowercase)
        in_rally = F.col("first_stroke").between(1, index)
        symbol = (
            F.when(F.col("unseen") & char.isin("S", "R"), "unseen_point")
            .when(in_rally, look_up(_RALLY_SYMBOL_BY_CHAR, lower_char))
            .otherwise(look_up(_SERVE_SYMBOL_BY_CHAR, lower_char))
        )
        position = (index + 1).alias("position")
        return F.struct(position, char.alias("found"), symbol.alias("symbol"))

    return F.transform(F.regexp_extract_all(code, F.lit("(?s)."), 0), to_token)


def _code_errors(code: Column) -> Column:
    """Return an array of error structs, one per check; `kind` is null where the check passed."""
    symbols, null = F.col("symbols"), F.lit(None)

    def check_character(token: Column) -> Column:
        return _error_struct(
            token["position"], token["found"], _classify_character_error(token)
        )

    def check_transition(token: Column, index: Column) -> Column:
        previous = F.coalesce(F.get(symbols, index - 1)["symbol"], F.lit("start"))
        return _error_struct(
            token["position"],
            token["found"],
            _classify_transition_error(previous, token["symbol"]),
        )

    has_ending = F.try_element_at(symbols, F.lit(-1))["symbol"].isin(*_ENDING_SYMBOLS)
    missing_ending = F.when(~F.coalesce(has_ending, F.lit(False)), "missing_ending")
    syntax_errors = F.concat(
        F.transform("characters", check_character),
        F.transform(symbols, check_transition),
        F.array(_error_struct(F.length(code) + 1, null, missing_ending)),
    )
    blank_errors = F.array(
        _error_struct(F.lit(1), null, F.when(code.isNotNull(), "blank_code"))
    )
    mismatch_error = _error_struct(
        null, null, F.when(F.col("serve_no") == 2, _serve_mismatch())
    )
    return F.array_append(
        F.when(code.rlike(r"\S"), syntax_errors).otherwise(blank_errors), mismatch_error
    )


def _classify_character_error(token: Column) -> Column:
    char, symbol = token["found"], token["symbol"]
    return (
        F.when(char.rlike(r"\s"), "stray_space")
        .when(char.rlike(r"\P{ASCII}"), "non_ascii")
        .when(symbol.isNull(), "unknown_character")
        .when(char.rlike("[A-Z]") & (symbol != "unseen_point"), "upper_case")
    )


def _classify_transition_error(previous: Column, symbol: Column) -> Column:
    return (
        F.when(F.concat_ws(" ", previous, symbol).isin(_ALLOWED_TRANSITIONS), None)
        .when(previous.isin("start", "let"), "missing_serve_direction")
        .when(previous.isin(*_ENDING_SYMBOLS), "text_after_ending")
        .otherwise(F.concat(F.lit("misplaced_"), symbol))
    )


def _error_struct(position: Column, found: Column, kind: Column) -> Column:
    return F.struct(
        position.cast("int").alias("position"),
        found.cast("string").alias("found"),
        kind.alias("kind"),
    )
