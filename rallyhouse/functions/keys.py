"""Deterministic surrogate keys, derived only from a row's own values and stable across runs."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rallyhouse.schemas import MATCH_COLUMNS, PAIRING_COLUMNS

FINGERPRINT_COLUMNS = ("_print1", "_print2")


def surrogate_key(columns: Sequence[str], unambiguous: bool = False) -> Column:
    """Return the hex SHA-256 of the column values concatenated with `|`, skipping nulls.

    Skipping nulls makes `(a, null)` and `(null, a)` collide. With `unambiguous`, values are hashed
    as JSON instead, which avoids collisions from nulls and embedded pipes but changes the keys.
    """
    if unambiguous:
        return F.sha2(F.to_json(F.struct(*columns)), 256)
    return F.sha2(
        F.concat_ws("|", *[F.col(name).cast("string") for name in columns]), 256
    )


def match_key() -> Column:
    """Build the match key from the date, tournament, round and both players."""
    return surrogate_key(MATCH_COLUMNS)


def key_shape() -> Column:
    """Return field lengths to resolve key collisions between matches with both player names.

    These collisions only occur when a field contains `|`, so the result is null otherwise.
    """
    text_columns = MATCH_COLUMNS[1:]
    lengths = F.concat_ws(
        ",", *[F.nvl(F.length(name), F.lit(-1)) for name in text_columns]
    )
    return F.when(F.concat_ws("", *text_columns).contains("|"), lengths)


def pairing_key() -> Column:
    """Build the match key without the round, so a pairing listed in several rounds has one key."""
    return surrogate_key(PAIRING_COLUMNS)


def player_key(name: Column | str) -> Column:
    """Return the hex SHA-256 of the exact name, or null for a null name."""
    return F.sha2(name, 256)


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash that, unlike plain `xxhash64`, is sensitive to null positions."""
    return F.xxhash64(F.lit(seed), *columns, *[F.isnull(name) for name in columns])


def fingerprint(columns: Sequence[str]) -> dict[str, Column]:
    """Return two hashes to use as a null-safe grouping or join key in place of wide columns.

    With 128 bits, the collision probability is negligible even for a trillion distinct values.
    """
    return {
        name: row_hash(columns, seed)
        for seed, name in enumerate(FINGERPRINT_COLUMNS, start=1)
    }


def uniform_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Hash the column values to a deterministic pseudorandom number between 0 and 1."""
    return row_hash(columns, seed) / 2.0**64 + 0.5
