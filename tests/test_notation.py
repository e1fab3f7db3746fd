"""Tests for rally code validation. The invalid codes are synthetic."""

from itertools import product

from pyspark.sql import functions as F

from rallyhouse.quality.notation import is_valid_code, find_notation_errors
from rallyhouse.quality.queries import rally_code_grammar_check
from tests.compare import assert_same_rows
from tests.made_up import make_df, raw_row

VALID_CODES = [
    "4*",
    "cc6+#",
    "4+b28v1*",
    "5f+-38b;1n@",
    "0q#",
    "S",
    "R",
    "6" + "f1b3" * 2000 + "*",
]
INVALID_CODES = {
    "": [(1, None, "blank_code")],
    "4f1": [(4, None, "missing_ending")],
    "f1*": [(1, "f", "missing_serve_direction")],
    "4 f1*": [(2, " ", "stray_space")],
    "4f1×*": [(4, "×", "non_ascii")],
    "4f1?*": [(4, "?", "unknown_character")],
    "4f81*": [(4, "1", "misplaced_direction")],
    "4f1n*": [(5, "*", "misplaced_winner")],
    "4*f1*": [(3, "f", "text_after_ending")],
    "4F1b2 ": [
        (2, "F", "upper_case"),
        (6, " ", "stray_space"),
        (7, None, "missing_ending"),
    ],
    "6" + "f1b3" * 500 + "?*": [(2002, "?", "unknown_character")],
}


def second_serves(spark, codes):
    return make_df(
        spark,
        "raw_points",
        [raw_row(first_srv="4n", second_srv=code) for code in codes],
    )


def test_reports_kind_and_position_of_each_error(spark):
    errors_df = find_notation_errors(
        second_serves(spark, [*VALID_CODES, *INVALID_CODES, *INVALID_CODES])
    )
    assert_same_rows(
        errors_df.select("serve_no", "code", "position", "found", "kind", "copies"),
        [
            (2, code, *error, 2)
            for code, errors in INVALID_CODES.items()
            for error in errors
        ],
    )


def test_detects_inconsistent_first_and_second_serves(spark):
    serves = {
        "missing_second_serve": ("4n", None),
        "second_serve_without_fault": ("4*", "5*"),
        "second_serve_without_first": (None, "5*"),
    }
    rows = [
        raw_row(match_id=kind, first_srv=a, second_srv=b)
        for kind, (a, b) in serves.items()
    ]
    errors_df = find_notation_errors(make_df(spark, "raw_points", rows))
    assert_same_rows(
        errors_df.select("match_id", "kind"), [(kind, kind) for kind in serves]
    )


def test_regex_and_parser_agree_on_all_short_codes(spark):
    codes = [
        "".join(code)
        for size in range(5)
        for code in product("c4+gnf17*#@", repeat=size)
    ]
    # An invalid first serve code forces every second serve to be parsed, including valid ones.
    raw_df = second_serves(spark, codes).withColumn("first_srv", F.lit("4"))
    invalid_df = (
        find_notation_errors(raw_df).where("serve_no = 2").select("code").distinct()
    )
    assert_same_rows(
        invalid_df,
        raw_df.where(~is_valid_code(F.col("second_srv"))).select("second_srv"),
    )


def test_error_positions_match_reported_characters(spark, data_dir):
    errors = [
        row for row in rally_code_grammar_check(spark, data_dir).collect() if row.found
    ]
    assert errors and all(row.code[row.position - 1] == row.found for row in errors)
