"""Parsing for the composite match id, `yyyyMMdd-gender-tournament-round-player1-player2`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATOR = "-"
# The fields that follow the date, in id order.
TEXT_FIELDS = ("gender", "tournament", "round_code", "player1_name", "player2_name")
FIELD_COUNT = 1 + len(TEXT_FIELDS)


def id_date(match_id: Column) -> Column:
    """Parse the id's first field as a date of exactly eight digits; return null if invalid."""
    prefix = F.substring_index(match_id, SEPARATOR, 1)
    # Casting is faster than parsing with a date pattern and ignores the session time zone.
    iso_date = F.concat_ws(
        "-", match_id.substr(1, 4), match_id.substr(5, 2), match_id.substr(7, 2)
    )
    return F.when(prefix.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))


def extract_year(match_id: Column) -> Column:
    """Parse the id's first four characters as a year; return null unless all four are digits."""
    prefix = F.substring(match_id, 1, 4)
    return F.when(prefix.rlike("[0-9]{4}"), prefix.try_cast("int"))


def with_id_fields(df: DataFrame) -> DataFrame:
    """Add `match_date`, the text fields and `field_count`, all parsed from `match_id`.

    Fields are parsed by position, so a hyphen inside a name shifts the later ones. Missing fields
    are null and empty ones stay empty. Malformed ids never raise an error.
    """
    fields = F.split("match_id", SEPARATOR)
    return df.withColumns(
        {
            "match_date": id_date(F.col("match_id")),
            **{
                name: F.get(fields, index)
                for index, name in enumerate(TEXT_FIELDS, start=1)
            },
            "field_count": F.array_size(fields),
        }
    )
