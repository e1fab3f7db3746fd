"""Example-based tests for the match ID, key, rally code, score and CSV field helpers."""

import hashlib
from datetime import date

import pytest
from pyspark.sql import functions as F

from rallyhouse.functions import csv_fields, keys, rally, scores
from rallyhouse.functions.match_ids import id_date, with_id_fields
from rallyhouse.functions.rates import percent
from rallyhouse.functions.rounds import LATE_CODES_WITH_QF, round_group
from rallyhouse.schemas import MATCH_COLUMNS, PLAYER_COLUMNS, TEXT, schema_of
from rallyhouse.sources.literals import create_literal_table
from tests.made_up import HEADER, make_df, raw_row, zone_row


def header_status(line):
    return csv_fields.header_status(csv_fields.parse_header(line))


CASES = {
    id_date: {
        "20240229-W": date(2024, 2, 29),
        "19700101": date(1970, 1, 1),
        "20230229-W": None,
        "2024714-W": None,
        " 20240714-W": None,
        None: None,
    },
    rally.is_serve_volley: {
        "4+b1": True,
        "c4+b1": False,
        "4b+1": False,
        "": False,
        None: None,
    },
    rally.reaches_volley: {
        "4+b1v2*": True,
        "4+b1n#": False,
        "4b1v2*": False,
        "4+b1V2*": False,
    },
    rally.is_ace: {
        "4*": True,
        "cc6+*": True,
        "4f1*": False,
        "4* ": False,
        "4*\n": False,
    },
    rally.stroke_count: {"4*": 0, "c4+b28v1*": 2, "5F1b3n@": 1, "": 0, None: None},
    rally.marked_strokes: {"4+b28v1*": ["b28", "v1*"], "6n": []},
    csv_fields.strict_int: {
        "002": 2,
        "+2": 2,
        "-7": -7,
        " 2": None,
        "2.0": None,
        "2" * 11: None,
    },
    csv_fields.split_fields: {
        "a, b,": ["a", " b", ""],
        'a,"b,c",""': ["a", "b,c", ""],
        r'"said \"out\"",x': ['said "out"', "x"],
    },
    header_status: {
        HEADER: "ok",
        "\N{BYTE ORDER MARK}" + HEADER.upper(): "ok",
        HEADER.replace("1st,2nd", "2nd,1st"): "reordered",
        HEADER + ",extra": "different",
        "a,b,c": "missing",
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_text_functions(spark, function):
    df = create_literal_table(
        spark, [(text,) for text in CASES[function]], schema_of(text=TEXT)
    )
    assert dict(df.select("text", function(F.col("text"))).collect()) == CASES[function]


def test_id_fields_are_parsed_by_position(spark):
    ids = ["20240714-W-Mid-Coast-F-Ann-Bea", "20240714-W--F"]
    parsed = with_id_fields(
        make_df(spark, "raw_points", [raw_row(match_id=raw_id) for raw_id in ids])
    )
    assert list(
        map(tuple, parsed.select(*MATCH_COLUMNS[1:], "field_count").collect())
    ) == [
        ("Mid", "Coast", "F", "Ann", 7),
        ("", "F", None, None, 4),
    ]


def test_keys_are_sha256_of_concatenated_fields(spark):
    point = make_df(spark, "zone_points", [zone_row(tournament="", player2_name="Zoë")])
    actual = point.select(
        keys.match_key(), keys.pairing_key(), keys.player_key("player2_name")
    )
    hash_inputs = ["2024-07-14||F|Ann|Zoë", "2024-07-14||Ann|Zoë", "Zoë"]
    assert list(actual.first()) == [
        hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs
    ]


@pytest.mark.parametrize(("unambiguous", "distinct_keys"), [(False, 1), (True, 2)])
def test_only_unambiguous_keys_distinguish_null_positions(
    spark, unambiguous, distinct_keys
):
    rows = [
        zone_row(player2_name=None),
        zone_row(player1_name=None, player2_name="Ann"),
    ]
    key = keys.surrogate_key(PLAYER_COLUMNS, unambiguous)
    assert (
        make_df(spark, "zone_points", rows).select(key).distinct().count()
        == distinct_keys
    )


def test_late_rounds_match_only_listed_codes(spark):
    codes = ["F", "SF", "Q", "QF", "Q1", "f", "", None]
    points = make_df(
        spark, "zone_points", [zone_row(round_code=code) for code in codes]
    )

    def get_late_round_codes(group_col):
        return {
            row.round_code for row in points.where(group_col != "Early Round").collect()
        }

    assert get_late_round_codes(round_group()) == {"F", "SF", "Q"}
    assert get_late_round_codes(round_group(LATE_CODES_WITH_QF)) == {
        "F",
        "SF",
        "Q",
        "QF",
    }


def test_percent_is_null_for_zero_or_null_denominator(spark):
    rates = spark.range(1).select(
        *[percent(F.lit(1), F.lit(total)) for total in (8, 0, None)]
    )
    assert tuple(rates.first()) == (12.5, None, None)


def test_advantage_scoring():
    assert set(scores.BREAK_POINTS) == {"0-40", "15-40", "30-40", "40-AD"}
    assert set(scores.GAME_POINTS) == {"40-0", "40-15", "40-30", "AD-40"}
    assert scores.call_after("40-AD", server_wins=True) == "40-40"
    assert scores.call_after("40-40", server_wins=False) == "40-AD"
