"""Phase 2: build and write the star schema from the raw zone."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyhouse.functions.rounds import LATE_CODES
from rallyhouse.functions.sides import has_both_names
from rallyhouse.operators.joins import join_null_safe
from rallyhouse.plans import star_schema
from rallyhouse.plans.zone import read_zone
from rallyhouse.schemas import (
    DIM_MATCH_SCHEMA,
    DIM_PLAYER_SCHEMA,
    FACT_PARTITION_COLUMNS,
    MATCH_COLUMNS,
    MATCH_JOIN_KEYS,
    STORED_FACT_SCHEMA,
)
from rallyhouse.session import run_concurrently
from rallyhouse.sources import storage
from rallyhouse.sources.parquet_table import ParquetTable, TableError
from rallyhouse.sources.scratch import materialized
from rallyhouse.sources.storage import join, require_disjoint_paths

log = logging.getLogger(__name__)


def fact_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the point fact table, partitioned by year and round group."""
    return ParquetTable(
        spark, path, STORED_FACT_SCHEMA, FACT_PARTITION_COLUMNS, optional=("key_shape",)
    )


@dataclass(frozen=True)
class StarSettings:
    """Match key and round group settings. `unfinished` names the job still changing them."""

    late_codes: Sequence[str] = LATE_CODES
    round_in_key: bool = True
    unfinished: str | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "late_codes", tuple(sorted(set(self.late_codes))))


class Star:
    """The three star schema tables under one directory, and the settings used to build them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.dim_match = ParquetTable(
            spark, join(path, "dim_match"), DIM_MATCH_SCHEMA, ("year",)
        )
        self.dim_player = ParquetTable(
            spark, join(path, "dim_player"), DIM_PLAYER_SCHEMA
        )
        self.fact = fact_table(spark, join(path, "fact_point"))
        self.tables = (self.dim_match, self.dim_player, self.fact)
        self._history = join(path, "_settings")

    def settings(self) -> StarSettings | None:
        """Return the most recently saved settings, if any."""
        for name in storage.list_visible_names(self.spark, self._history)[-1:]:
            return StarSettings(
                **storage.read_json_record(self.spark, join(self._history, name))
            )
        return None

    def create_if_absent(self, settings: StarSettings) -> None:
        """Create an empty star schema if it does not exist."""
        if (
            not storage.list_visible_names(self.spark, self.path)
            and not self.settings()
        ):
            self._remember(settings)
        for table in self.tables:
            table.create_if_absent()

    @contextmanager
    def changing_to(self, settings: StarSettings, job: str) -> Iterator[None]:
        """Save changed settings, marked unfinished to block loads until the body succeeds."""
        has_changed = self.settings() != settings
        if has_changed:
            self._remember(replace(settings, unfinished=job))
        yield
        if has_changed:
            self._remember(settings)

    def late_codes(self, expected: Sequence[str] | None = None) -> Sequence[str]:
        """Return the late-round codes a load must use. Raise `TableError` if it cannot proceed."""
        stored = self.settings()
        if not stored:
            problem = "has no stored settings; build it first"
        elif stored.unfinished:
            problem = f"has an unfinished {stored.unfinished}; run that again first"
        elif not stored.round_in_key:
            problem = "has no round in its key, so it can only be built anew"
        elif expected is not None and set(expected) != set(stored.late_codes):
            problem = (
                f"has the late rounds {list(stored.late_codes)}, not {list(expected)}"
            )
        else:
            return stored.late_codes
        raise TableError(f"the star at {self.path} {problem}")

    def _remember(self, settings: StarSettings) -> None:
        name = f"{len(storage.list_visible_names(self.spark, self._history)):08d}.json"
        storage.write_json_record(
            self.spark, join(self._history, name), asdict(settings)
        )


@dataclass(frozen=True)
class StarReport:
    """The number of rows a job wrote to each star schema table."""

    matches: int
    players: int
    fact_rows: int


def build_star(
    spark: SparkSession,
    zone_path: str,
    star_path: str,
    late_codes: Sequence[str] = LATE_CODES,
    round_in_key: bool = True,
) -> StarReport:
    """Build all three tables from the zone, overwriting any existing data.

    Without `round_in_key`, a pairing listed in two rounds shares one key and its points are
    double-counted. That mode exists for compatibility with data marts that already use such keys.
    """
    star = Star(spark, star_path)
    require_disjoint_paths(spark, zone_path, *[table.path for table in star.tables])
    return write_star(read_zone(spark, zone_path), star, late_codes, round_in_key)


def write_star(
    points: DataFrame,
    star: Star,
    late_codes: Sequence[str] = LATE_CODES,
    round_in_key: bool = True,
) -> StarReport:
    """Like `build_star`, but from any DataFrame of cleaned points. The input is scanned twice."""

    def write_matches() -> int:
        matches = star_schema.build_match_dimension(points, late_codes, round_in_key)
        return star.dim_match.overwrite(star.dim_match.gathered(matches))

    def write_players() -> int:
        names = star_schema.extract_player_names(star.dim_match.read())
        return star.dim_player.overwrite(star_schema.build_player_dimension(names))

    def write_fact() -> int:
        return star.fact.overwrite(
            star.fact.gathered(star_schema.build_point_fact(points, late_codes))
        )

    def write_fact_by_pairing() -> int:
        return write_pairing_fact(points, star.dim_match.read(), star.fact, late_codes)

    with star.changing_to(StarSettings(late_codes, round_in_key), "build"):
        if round_in_key:
            (match_rows, player_rows), fact_rows = run_concurrently(
                star.spark, lambda: (write_matches(), write_players()), write_fact
            )
        else:
            match_rows = write_matches()
            player_rows, fact_rows = run_concurrently(
                star.spark, write_players, write_fact_by_pairing
            )
    report = StarReport(match_rows, player_rows, fact_rows)
    log.info("built the star at %s: %s", star.path, report)
    return report


def write_pairing_fact(
    points: DataFrame,
    matches: DataFrame,
    fact: ParquetTable,
    late_codes: Sequence[str] = LATE_CODES,
) -> int:
    """Write the fact table keyed without the round, given the match dimension of `points`."""
    with materialized(
        star_schema.find_multi_round_pairings(matches)
    ) as multi_round_pairings:
        return fact.overwrite(
            fact.gathered(
                star_schema.build_pairing_fact(points, multi_round_pairings, late_codes)
            )
        )


def extract_partition(star: Star, year: int, round_group: str) -> DataFrame:
    """Return one fact partition joined to its match columns. The key must include the round."""
    in_partition = (F.col("year") == year) & (F.col("round_group") == round_group)
    matches = star_schema.with_key_shape(
        star.dim_match.read().where(in_partition & has_both_names())
    )
    points = star.fact.read().where(in_partition).drop(*FACT_PARTITION_COLUMNS)
    match_attributes = matches.select(*MATCH_JOIN_KEYS, *MATCH_COLUMNS)
    return join_null_safe(points, match_attributes, MATCH_JOIN_KEYS, "inner").drop(
        "key_shape"
    )


def get_matches_with_fact_counts(star: Star) -> DataFrame:
    """Return the match dimension with each match's fact row count in `fact_rows`."""
    matches = star.dim_match.read()
    counts = star.fact.read().groupBy(*MATCH_JOIN_KEYS).count()
    joined = join_null_safe(
        star_schema.with_key_shape(matches), counts, MATCH_JOIN_KEYS, "left"
    )
    # A match missing a player name has no fact rows, but may share its key with one that has some.
    fact_rows = F.zeroifnull(F.when(has_both_names(), F.col("count"))).alias(
        "fact_rows"
    )
    return joined.select(*matches.columns, fact_rows)
