"""Column names and types for every table the warehouse reads or writes."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()


def schema_of(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, dtype) for name, dtype in column_types.items()]
    )


# Raw point file columns in file order, as (column name, CSV header name, data type).
_RAW_FIELDS = (
    ("match_id", "match_id", TEXT),
    ("pt", "Pt", INT),
    ("set1", "Set1", INT),
    ("set2", "Set2", INT),
    ("gm1", "Gm1", INT),
    ("gm2", "Gm2", INT),
    ("pts", "Pts", TEXT),
    ("gm_no", "Gm#", INT),
    ("tbset", "Tbset", TEXT),
    ("svr", "Svr", INT),
    ("first_srv", "1st", TEXT),
    ("second_srv", "2nd", TEXT),
    ("notes", "Notes", TEXT),
    ("pt_winner", "PtWinner", INT),
)
HEADER_NAMES = {name: header for name, header, _ in _RAW_FIELDS}
RAW_TYPES = {name: dtype for name, _, dtype in _RAW_FIELDS}
RAW_COLUMNS = tuple(RAW_TYPES)
RAW_SCHEMA = schema_of(**RAW_TYPES)

MATCH_TYPES = {
    "match_date": DATE,
    "tournament": TEXT,
    "round_code": TEXT,
    "player1_name": TEXT,
    "player2_name": TEXT,
}
MATCH_COLUMNS = tuple(MATCH_TYPES)
PLAYER_COLUMNS = ("player1_name", "player2_name")
# A pairing is the match columns minus the round. The same pairing can appear in several rounds.
PAIRING_COLUMNS = ("match_date", "tournament", *PLAYER_COLUMNS)

SCORE_COLUMNS = ("set1", "set2", "gm1", "gm2", "pts", "gm_no", "svr")
POINT_VALUE_COLUMNS = (*SCORE_COLUMNS, "first_srv", "second_srv", "pt_winner")
_POINT_TYPES = {"point_id": INT} | {
    name: RAW_TYPES[name] for name in POINT_VALUE_COLUMNS
}
ZONE_SCHEMA = schema_of(**_POINT_TYPES, **MATCH_TYPES)
ZONE_COLUMNS = tuple(ZONE_SCHEMA.names)
STORED_ZONE_SCHEMA = schema_of(**_POINT_TYPES, **MATCH_TYPES, year=INT)

# Maps zone column names to fact table column names, where they differ.
FACT_COLUMN_MAP = {
    "pts": "game_score",
    "gm_no": "game_number_in_match",
    "svr": "server_id",
    "first_srv": "rally_1st_serve",
    "second_srv": "rally_2nd_serve",
    "pt_winner": "point_winner_id",
}
FACT_PARTITION_COLUMNS = ("year", "round_group")
FACT_SCHEMA = schema_of(
    match_key=TEXT,
    **{FACT_COLUMN_MAP.get(name, name): dtype for name, dtype in _POINT_TYPES.items()},
    year=INT,
    round_group=TEXT,
)
# `match_key` can collide across matches; adding `key_shape` makes the join key unique.
MATCH_JOIN_KEYS = ("match_key", "key_shape")
STORED_FACT_SCHEMA = StructType([*FACT_SCHEMA, *schema_of(key_shape=TEXT)])
DIM_MATCH_SCHEMA = schema_of(**MATCH_TYPES, match_key=TEXT, year=INT, round_group=TEXT)
DIM_PLAYER_SCHEMA = schema_of(player_name=TEXT, player_key=TEXT, player_id=LONG)

FORMAT_SCHEMA = schema_of(**MATCH_TYPES, best_of=INT)
LINE_SCHEMA = schema_of(file_name=TEXT, line_no=LONG, line_text=TEXT)
FEED_SCHEMA = schema_of(
    feed_id=LONG, received_at=TIME, recorded_at=TIME, change_kind=TEXT, **RAW_TYPES
)
REQUEST_SCHEMA = schema_of(
    request_id=LONG,
    query_type=TEXT,
    target_year=INT,
    target_round=TEXT,
    rally_pattern=TEXT,
    is_second_serve=BOOLEAN,
)
