"""Test data builders. All matches, names and malformed text are synthetic."""

import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rallyhouse import schemas
from rallyhouse.schemas import MATCH_COLUMNS, POINT_VALUE_COLUMNS, RAW_COLUMNS

SCHEMAS = {
    "zone_points": schemas.ZONE_SCHEMA,
    "raw_points": schemas.RAW_SCHEMA,
    "point_lines": schemas.LINE_SCHEMA,
    "point_feed": schemas.FEED_SCHEMA,
    "metric_requests": schemas.REQUEST_SCHEMA,
    "match_formats": schemas.FORMAT_SCHEMA,
}
HEADER = "match_id,Pt,Set1,Set2,Gm1,Gm2,Pts,Gm#,Tbset,Svr,1st,2nd,Notes,PtWinner"
FINAL_MATCH = dict(zip(MATCH_COLUMNS, (date(2024, 7, 14), "Open", "F", "Ann", "Bea")))
FINAL_MATCH_ID = "20240714-W-Open-F-Ann-Bea"
FIRST_POINT = dict(zip(POINT_VALUE_COLUMNS, (0, 0, 0, 0, "0-0", 1, 1, "4*", None, 1)))
INT_MAX = 2**31 - 1

_NAMES = (
    *("Ann", "ann", "Bea", "Cy", "", " ", "_", "F", "😀", "￮"),
    *("Zoë_Marlow", "Zoë Marlow", "ZOE_MARLOW", "Zoe_Marlo", "Zoe_Barlo", "Zo_Marlo"),
)
_ROUNDS = ("F", "SF", "Q", "QF", "R16", "f", "", None)
_DATES = (
    *(
        date(1, 1, 1),
        date(1970, 1, 1),
        date(2021, 1, 1),
        date(2021, 12, 30),
        date(2021, 12, 31),
    ),
    *(
        date(2023, 5, 5),
        date(2024, 2, 29),
        date(2025, 1, 1),
        date(2025, 6, 1),
        date(9999, 12, 31),
    ),
)
_EDGE_CASE_CODES = (
    *(
        None,
        "",
        " ",
        "+",
        "😀+v",
        "c4+v*",
        "cc6*",
        "6*\n",
        "4+",
        "5B1F+3D#",
        '4"*',
        "4\\",
        "a,b@",
    ),
    *("4\n+f1*", "S", "R", "4d@", "#4", "6" + "f1b3" * 300 + "*"),
)
_EDGE_CASE_INTS = (None, None, 0, 3, 6, 7, -1, INT_MAX, INT_MAX - 1, -INT_MAX - 1)
_EDGE_CASE_IDS = (
    *(None, "", "-", "20240714", "20240714-W", "20240714-W-", "20240714-W-Open-F-Ann"),
    *(
        "20230229-W-Open-F-Ann-Bea",
        "2024714-W-Open-F-Ann-Bea",
        "202407140-W-Open-F-Ann-Bea",
    ),
    *(" 20240714-W-Open-F-Ann-Bea", "2024-07-14-W-Open-F-Ann-Bea", "20240714-----"),
    *(
        "20240714-W-Open-F-Ann-Lee-Bea",
        "00000101-W-Open-F-Ann-Bea",
        "+2024071-W-Open-F-Ann-Bea",
    ),
)


def zone_row(**overrides: object) -> dict:
    return {"point_id": 1, **FIRST_POINT, **FINAL_MATCH, **overrides}


# Two pairs of distinct matches whose pipe-delimited keys collide.
KEY_COLLISION_ROWS = [
    zone_row(player1_name="A|B", player2_name="C"),
    zone_row(player1_name="A", player2_name="B|C"),
    zone_row(tournament="T|QF", round_code=None),
    zone_row(tournament="T", round_code="QF"),
]


def raw_row(**overrides: object) -> dict:
    return {"match_id": FINAL_MATCH_ID, "pt": 1, **FIRST_POINT, **overrides}


def feed_row(
    feed_id: int, minute: float | None, change_kind: str = "put", **overrides: object
) -> dict:
    base_time = datetime(2024, 7, 14, 12)
    timestamps = {
        "received_at": base_time + timedelta(minutes=feed_id),
        "recorded_at": (
            None if minute is None else base_time + timedelta(minutes=minute)
        ),
    }
    values = (
        raw_row() if change_kind == "put" else {"match_id": FINAL_MATCH_ID, "pt": 1}
    )
    return {
        "feed_id": feed_id,
        "change_kind": change_kind,
        **timestamps,
        **values,
        **overrides,
    }


def csv_line(row: Mapping[str, object]) -> str:
    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        escaped = text.replace("\\", "\\\\").replace('"', '\\"')
        return f'"{escaped}"' if value == "" or set(',"\r\n') & set(text) else text

    return ",".join(format_field(row.get(name)) for name in RAW_COLUMNS)


def write_csv(path: Path, rows: Iterable[dict], header: str = HEADER) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([header, *map(csv_line, rows)]), encoding="utf-8")
    return str(path)


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(rows, SCHEMAS[table_name]), SCHEMAS[table_name]
    )


def write_table(path: Path, table_name: str, rows: Iterable[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, SCHEMAS[table_name]), path)
    return str(path)


def write_tables(output_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    for name in SCHEMAS:
        write_table(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def simulate_match(
    rng: random.Random, sets_to_win: int = 2, serve_win_prob: float = 0.64, **match
) -> list:
    """Simulate one match under standard tennis scoring and return its points as valid zone rows."""
    rows = []
    sets = {1: 0, 2: 0}
    games = {1: 0, 2: 0}
    game_no = 0
    server = rng.choice((1, 2))
    while max(sets.values()) < sets_to_win:
        game_no = game_no + 1
        points = {1: 0, 2: 0}
        first_server = server
        is_tiebreak = games[1] == games[2] == 6
        while (
            max(points.values()) < (7 if is_tiebreak else 4)
            or abs(points[1] - points[2]) < 2
        ):
            winner = server if rng.random() < serve_win_prob else 3 - server
            match_score = (sets[1], sets[2], games[1], games[2])
            point_score = _format_score(points[server], points[3 - server], is_tiebreak)
            values = (
                *match_score,
                point_score,
                game_no,
                server,
                *_generate_serves(rng, winner == server),
                winner,
            )
            rows.append(
                zone_row(
                    point_id=len(rows) + 1, **dict(zip(FIRST_POINT, values)), **match
                )
            )
            points[winner] += 1
            if is_tiebreak and (points[1] + points[2]) % 2:
                server = 3 - server
        games[winner] += 1
        server = 3 - first_server
        if is_tiebreak or (
            games[winner] >= 6 and games[winner] - games[3 - winner] >= 2
        ):
            sets[winner] += 1
            games = {1: 0, 2: 0}
    return rows


def _format_score(server_points: int, returner_points: int, is_tiebreak: bool) -> str:
    if is_tiebreak:
        return f"{server_points}-{returner_points}"
    if min(server_points, returner_points) >= 3:
        return {0: "40-40", 1: "AD-40", -1: "40-AD"}[server_points - returner_points]
    return "-".join(
        ("0", "15", "30", "40")[points] for points in (server_points, returner_points)
    )


def _generate_serves(rng: random.Random, server_wins: bool) -> tuple[str, str | None]:
    num_strokes = rng.randint(0 if server_wins else 1, 7)
    modifiers = ("", "1", "2", "38", "+3")
    rally = "".join(
        rng.choice("ffbbrsvzol") + rng.choice(modifiers) for _ in range(num_strokes)
    )
    ending = "*" if (num_strokes % 2 == 0) == server_wins else rng.choice(("n@", "d#"))
    code = rng.choice(("4", "5", "6", "4+", "c6")) + rally + ending
    return (
        (code, None) if rng.random() < 0.65 else (rng.choice(("4n", "6d", "5+w")), code)
    )


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    zone_rows = _generate_edge_case_zone(rng)
    raw_rows = _generate_edge_case_delivery(
        rng, zone_rows[:400] + _generate_edge_case_zone(rng)[:400]
    )
    return {
        "zone_points": zone_rows,
        "raw_points": raw_rows,
        "point_lines": _generate_edge_case_lines(rng, raw_rows),
        "point_feed": _generate_edge_case_feed(rng, raw_rows[200:600]),
        "metric_requests": _generate_edge_case_requests(rng),
        "match_formats": [
            row | {"best_of": rng.choice((3, 5, 4, None))} for row in zone_rows[::40]
        ],
    }


def _corrupt_row(rng: random.Random, row: dict, rate: float) -> dict:
    def pick_edge_case_value(column: str) -> object:
        if column == "pts":
            return rng.choice((None, "", "40-AD", "AD-40", "15 - 0", "5-4", "40-ad"))
        return rng.choice(
            _EDGE_CASE_CODES if column.endswith("_srv") else _EDGE_CASE_INTS
        )

    columns = [
        column for column in ("point_id", "pt", *POINT_VALUE_COLUMNS) if column in row
    ]
    return row | {
        column: pick_edge_case_value(column)
        for column in columns
        if rng.random() < rate
    }


def _generate_edge_case_zone(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(36):
        players = rng.choices((*_NAMES, *_NAMES[:4], None), k=2)
        event_fields = map(
            rng.choice, (_DATES, ("Open", "open ", "", 'a,"b"'), _ROUNDS)
        )
        match = simulate_match(
            rng, **dict(zip(MATCH_COLUMNS, (*event_fields, *players)))
        )
        match = match[: rng.choice((3, 40, 400))]
        rows += [_corrupt_row(rng, row, 0.015) for row in match]
        rows += [_corrupt_row(rng, row, 0.2) for row in rng.sample(match, 3)]
        if rng.random() < 0.4:
            other_round = rng.choice(_ROUNDS)
            rows += [
                row | {"round_code": other_round}
                for row in match[: rng.choice((5, 35, 400))]
            ]
    # Distinct matches whose keys collide because key generation skips nulls.
    rows += [
        zone_row(player2_name=None),
        zone_row(player1_name=None, player2_name="Ann"),
    ]
    rows += [zone_row(round_code=None, player1_name="F", player2_name="Ann")]
    rows += KEY_COLLISION_ROWS
    rows += [
        zone_row(point_id=n) for n in (*range(INT_MAX - 4, INT_MAX + 1), *range(-3, 2))
    ]
    distinct = {tuple(row.items()): row for row in rows if row["pt_winner"] is not None}
    return list(distinct.values())


def _generate_edge_case_delivery(
    rng: random.Random, zone_rows: list[dict]
) -> list[dict]:
    rows = [raw_row(match_id=match_id) for match_id in _EDGE_CASE_IDS] + [{}, {}]
    for point in zone_rows:
        match_date, *fields = (point[name] for name in MATCH_COLUMNS)
        for _ in range(rng.choice((1, 1, 1, 1, 3))):
            id_prefix = (match_date.isoformat().replace("-", ""), rng.choice("WWWM"))
            row = {name: point[name] for name in POINT_VALUE_COLUMNS} | {
                "match_id": "-".join(
                    (*id_prefix, *(text for text in fields if text is not None))
                ),
                "pt": point["point_id"],
                "tbset": rng.choice(("1", "1", "1", "True", None)),
                "notes": rng.choice(
                    (None,) * 9 + ("", 'said "out", twice 🎾', "x, y" * 3000)
                ),
            }
            rows.append(_corrupt_row(rng, row, 0.005))
    return rows


def _generate_edge_case_lines(rng: random.Random, raw_rows: list[dict]) -> list[dict]:
    int_strings = (
        "002",
        "+2",
        "-0",
        " 2",
        "2 ",
        "2.0",
        "3 (1)",
        "n/a",
        "2147483648",
        " 01 ",
        "+1",
    )
    edge_cases = [
        "",
        "  ",
        "\t",
        ",",
        "," * 13,
        HEADER,
        "#" + FINAL_MATCH_ID,
        csv_line(raw_row()) + ",",
    ]
    edge_cases += [
        csv_line(raw_row(pt=7, gm1=text, pt_winner=text)) for text in int_strings
    ]
    edge_cases += [
        csv_line(raw_row(pt=text)) for text in ("٤", "4\x7f", "\t4", "-", "4e0")
    ]
    edge_cases += [csv_line(raw_row(pt=10, notes="a\rb\r\nc", first_srv="4\ufdd0n\n*"))]
    edge_cases += [csv_line(raw_row(pt=8))[:-6], csv_line(raw_row(pt=9)) + ",x,4+v*"]
    first_lines = {
        "plain.csv": HEADER,
        "_hidden/a b=%2F*?.csv": "﻿" + HEADER.upper(),
        "": HEADER.replace("1st,2nd", "2nd,1st"),
        "x" * 400: HEADER.replace("1st", "first") + ",x,1ST,1st",
        "quoted.csv": HEADER.replace("match_id", '"match_id"'),
        "headless.csv": csv_line(raw_row(pt=99)),
        "blank_first.csv": " ",
        "no_first.csv": None,
    }
    lines = [{"file_name": "header_only.csv", "line_no": 1, "line_text": HEADER}]
    for index, (file_name, first_line) in enumerate(first_lines.items()):
        texts = [
            first_line,
            *map(csv_line, [raw_row(pt=200 + index), *rng.sample(raw_rows, 120)]),
            *edge_cases,
        ]
        numbered = [
            (line_no, text) for line_no, text in enumerate(texts, 1) if text is not None
        ]
        lines += [
            {"file_name": file_name, "line_no": n, "line_text": text}
            for n, text in numbered
        ]
    return lines


def _generate_edge_case_feed(rng: random.Random, raw_rows: list[dict]) -> list[dict]:
    records = []
    for feed_id in rng.sample(range(900), 900):
        change_kind = rng.choice(("put",) * 7 + ("delete", "delete", "PUT"))
        row = rng.choice(raw_rows)
        event_time = datetime(2024, 3, 10) + timedelta(minutes=30 * rng.randrange(90))
        event_time += timedelta(microseconds=rng.choice((0, 0, 0, 1, -1)))
        delay = timedelta(seconds=rng.choice((-0.5, 0, 1.25, 600, 600.000001, 90_000)))
        point_key = {"match_id": row.get("match_id"), "pt": row.get("pt")}
        record = (
            point_key if change_kind == "delete" else _corrupt_row(rng, row, 0.02)
        ) | {
            "feed_id": feed_id,
            "received_at": event_time + delay,
            "recorded_at": None if rng.random() < 0.05 else event_time,
            "change_kind": change_kind,
        }
        records += [record] * rng.choice((1, 1, 1, 2, 4))
    return records


def _generate_edge_case_requests(rng: random.Random) -> list[dict]:
    patterns = (None, "", "@", "*", "%", "_", ".", "'", "\\", "f1", "😀", "\n")
    return [
        {
            "request_id": request_id,
            "query_type": rng.choice(
                (None, "Q2", "Q4", "Q4_NUM", "xQ4_NUM", "Q6_DEN", "xQ6_NUM")
            ),
            "target_year": rng.choice((None, 1, 2019, 2021, 2024, 2025)),
            "target_round": rng.choice(
                (None, "Late Round", "Early Round", "late round")
            ),
            "rally_pattern": rng.choice(
                patterns + ("COMPLEX_VOLLEY", "COMPLEX_APPROACH") * 4
            ),
            "is_second_serve": rng.choice((None, False, False, True)),
        }
        for request_id in range(300)
    ]
