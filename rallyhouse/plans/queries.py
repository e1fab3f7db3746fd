"""Warehouse jobs that read from a data directory and write tables to a new scratch directory."""

import logging
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyhouse.functions.keys import pairing_key
from rallyhouse.functions.rates import conditional_counts, column_totals
from rallyhouse.functions.rounds import LATE_CODES_WITH_QF, LATE_ROUND
from rallyhouse.functions.sides import server_won
from rallyhouse.metrics.counters import counter_conditions
from rallyhouse.models.matching import conform_player_names
from rallyhouse.operators.compaction import compact, get_partition_file_stats
from rallyhouse.plans import ingestion, star_schema, zone_loads
from rallyhouse.plans.cleaning import clean_points, get_usable_points
from rallyhouse.plans.rekeying import rekey_players
from rallyhouse.plans.star import Star, build_star, extract_partition, fact_table
from rallyhouse.plans.zone import read_zone, store_zone
from rallyhouse.schemas import (
    FACT_PARTITION_COLUMNS,
    FACT_SCHEMA,
    INT,
    LONG,
    MATCH_COLUMNS,
    TEXT,
    ZONE_COLUMNS,
    schema_of,
)
from rallyhouse.session import run_concurrently
from rallyhouse.sources import datasets
from rallyhouse.sources.line_archive import unpack_files
from rallyhouse.sources.literals import create_literal_table
from rallyhouse.sources.parquet_table import ParquetTable, Partition
from rallyhouse.sources.scratch import materialize, new_scratch_path, side_output_path
from rallyhouse.workflow import Warehouse, run_workflow

log = logging.getLogger(__name__)

_ROW_CHANGE_SCHEMA = schema_of(
    year=INT, round_group=TEXT, rows_before=LONG, rows_after=LONG
)


def ingest_point_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source CSV files into a raw zone and read it back."""
    inbox = new_scratch_path(spark, "inbox")
    zone_path = new_scratch_path(spark, "zone")
    unpack_files(datasets.point_lines(spark, data_dir), inbox)
    ingestion.ingest_files(spark, inbox, zone_path)
    return read_zone(spark, zone_path)


def cleaned_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned zone rows for the typed batch without writing anything."""
    return clean_points(datasets.raw_points(spark, data_dir))


def strict_ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run strict ingestion and return the quarantined rows with their rejection reason."""
    zone_path = new_scratch_path(spark, "zone")
    quarantine = new_scratch_path(spark, "quarantine")
    ingestion.ingest_strictly(
        datasets.raw_points(spark, data_dir), zone_path, quarantine
    )
    return ingestion.quarantine_table(spark, quarantine).read()


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema with the round in the match key and return the fact table."""
    return _build_scratch_star(spark, data_dir).fact.read().select(*FACT_SCHEMA.names)


def star_schema_build_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema without the round in the match key and return the fact table."""
    return (
        _build_scratch_star(spark, data_dir, round_in_key=False)
        .fact.read()
        .select(*FACT_SCHEMA.names)
    )


def files_to_report_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the workflow through ingestion, resume it in a second run and return the report."""
    base_path = new_scratch_path(spark, "warehouse")
    warehouse = Warehouse(spark, base_path)
    unpack_files(datasets.point_lines(spark, data_dir), warehouse.inbox)
    run_workflow(spark, base_path, stop_after="ingest")
    run_workflow(spark, base_path)
    return warehouse.report.read()


def dim_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the match dimension with both key formats, providing a mapping between them."""
    matches = star_schema.build_match_dimension(datasets.zone_points(spark, data_dir))
    key_without_round = pairing_key().alias("match_key_as_written")
    columns = (*MATCH_COLUMNS, "match_key", key_without_round, *FACT_PARTITION_COLUMNS)
    return _write_scratch_table(matches.select(*columns), "dim_match").read()


def dim_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a single player dimension from both player columns."""
    names = star_schema.extract_player_names(datasets.zone_points(spark, data_dir))
    return _write_scratch_table(
        star_schema.build_player_dimension(names), "dim_player"
    ).read()


def fact_partition_extract(
    spark: SparkSession, data_dir: str, year: int = 2024, round_group: str = LATE_ROUND
) -> DataFrame:
    """Extract one fact partition (late rounds by default), joined to the match dimension."""
    return extract_partition(_build_scratch_star(spark, data_dir), year, round_group)


def fact_with_player_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's player dimension keys for the server, returner and winner."""
    return star_schema.derive_point_player_keys(datasets.zone_points(spark, data_dir))


def star_rekey_players(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rekey a star schema with canonical player names and return the old-to-new match key map."""
    name_map = conform_player_names(datasets.zone_points(spark, data_dir))
    map_path = side_output_path(spark, output_dir, "key_map")
    return rekey_players(_build_scratch_star(spark, data_dir), name_map, map_path)


def fact_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table in four quarterly appends, compact it and compare file statistics."""
    fact = fact_table(spark, new_scratch_path(spark, "fact"))
    fact.create_if_absent()
    points = datasets.zone_points(spark, data_dir)
    batches = [
        points.where(F.quarter("match_date") == quarter) for quarter in (1, 2, 3, 4)
    ]
    run_concurrently(
        spark,
        *[
            partial(fact.append, star_schema.build_point_fact(batch))
            for batch in batches
        ],
    )
    before = materialize(get_partition_file_stats(fact)).alias("before")
    compact(fact)
    return before.join(
        get_partition_file_stats(fact).alias("after"),
        list(FACT_PARTITION_COLUMNS),
        "full",
    ).select(
        *FACT_PARTITION_COLUMNS,
        F.col("before.rows").alias("rows_before"),
        F.col("after.rows").alias("rows_after"),
        F.col("before.files").alias("files_before"),
        F.col("after.files").alias("files_after"),
        "after.largest_file_rows",
    )


def zone_append_new_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the batch's new rows to an existing zone and return them."""
    zone_path = _write_scratch_zone(spark, data_dir)
    audit_path = new_scratch_path(spark, "audit")
    zone_loads.append_new_points(
        datasets.raw_points(spark, data_dir), zone_path, audit_path
    )
    return spark.read.parquet(audit_path).where(~F.col("stored")).select(*ZONE_COLUMNS)


def zone_replace_resent_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert whole matches from the batch into an existing zone and return each match's outcome."""
    zone_path = _write_scratch_zone(spark, data_dir)
    outcomes = zone_loads.upsert_matches(
        datasets.raw_points(spark, data_dir), zone_path
    )
    return zone_loads.with_retained_matches(outcomes, read_zone(spark, zone_path))


def feed_merge_into_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's inserts, updates and deletes into an existing zone and read it back."""
    zone_path = _write_scratch_zone(spark, data_dir)
    zone_loads.merge_feed(datasets.point_feed(spark, data_dir), zone_path)
    return read_zone(spark, zone_path)


def _build_scratch_star(
    spark: SparkSession, data_dir: str, round_in_key: bool = True
) -> Star:
    star = Star(spark, new_scratch_path(spark, "star"))
    zone_path = datasets.table_path(data_dir, "zone_points")
    build_star(spark, zone_path, star.path, round_in_key=round_in_key)
    return star


def _write_scratch_zone(spark: SparkSession, data_dir: str) -> str:
    zone_path = new_scratch_path(spark, "zone")
    store_zone(datasets.zone_points(spark, data_dir), zone_path)
    return zone_path


def _write_scratch_table(df: DataFrame, name: str) -> ParquetTable:
    table = ParquetTable(
        df.sparkSession, new_scratch_path(df.sparkSession, name), df.schema
    )
    count = table.overwrite(df)
    log.info("wrote %d rows to %s", count, table.path)
    return table


def _compare_row_counts(
    fact: ParquetTable, before: Mapping[Partition, int]
) -> DataFrame:
    after = fact.partition_rows()
    rows = [
        (*key, before.get(key, 0), after.get(key, 0))
        for key in sorted({*before, *after})
    ]
    return create_literal_table(fact.spark, rows, _ROW_CHANGE_SCHEMA)


def _get_partition_counts(star: Star, stage: str) -> DataFrame:
    conditions = {
        "fact_rows": F.lit(True),
        **counter_conditions(["aces"]),
        "server_won": server_won(),
    }
    points = star_schema.with_zone_column_names(star.fact.read()).groupBy(
        *FACT_PARTITION_COLUMNS
    )
    matches = star.dim_match.read().select(
        *FACT_PARTITION_COLUMNS, F.lit(1).alias("matches")
    )
    combined = matches.unionByName(
        points.agg(*conditional_counts(conditions)), allowMissingColumns=True
    )
    counts = combined.groupBy(*FACT_PARTITION_COLUMNS).agg(
        *column_totals(["matches", *conditions])
    )
    return materialize(counts.select(F.lit(stage).alias("stage"), "*"))
