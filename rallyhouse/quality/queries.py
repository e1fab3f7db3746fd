"""Data quality queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rallyhouse.operators.profile import profile_columns
from rallyhouse.plans.cleaning import with_rejection_reason
from rallyhouse.quality import (
    deliveries,
    feed_audits,
    notation,
    replay,
    star_audits,
    zone_audits,
)
from rallyhouse.quality.id_repairs import propose_repairs, recover_quarantined_points
from rallyhouse.sources.datasets import (
    point_feed,
    point_lines,
    raw_points,
    table_path,
    zone_points,
)
from rallyhouse.sources.line_archive import parse_records
from rallyhouse.sources.scratch import new_scratch_path, write_and_reload


def csv_typed_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse delivered lines into the 14 typed columns, keeping corrupt records and their source."""
    return parse_records(point_lines(spark, data_dir))


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivered file's header and count its malformed lines."""
    return deliveries.audit_files(point_lines(spark, data_dir))


def match_id_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every match id into its fields and flag which ids are well formed."""
    return deliveries.audit_match_ids(raw_points(spark, data_dir))


def match_id_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose repairs for match ids with extra hyphens, spaces or the wrong date format."""
    return propose_repairs(raw_points(spark, data_dir))


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover, as zone rows, the points that strict ingestion rejects for a repairable id."""
    raw = raw_points(spark, data_dir)
    rejected = with_rejection_reason(raw).dropna(subset="reason")
    return recover_quarantined_points(rejected, propose_repairs(raw))


def ingest_row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile delivered row counts with fact table row counts per season."""
    return deliveries.build_row_funnel(raw_points(spark, data_dir))


def merged_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which rows cleaning deduplicates, and whether they were exact duplicates."""
    return deliveries.audit_merged_duplicates(raw_points(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the delivery: type, nulls, distinct values and range."""
    return profile_columns(raw_points(spark, data_dir))


def rally_code_grammar_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the position and kind of every error in the delivery's rally codes."""
    return notation.find_notation_errors(raw_points(spark, data_dir))


def conflicting_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find points that are stored in several versions and are therefore counted more than once."""
    return zone_audits.find_conflicting_versions(zone_points(spark, data_dir))


def missing_point_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of point ids missing from each match."""
    return zone_audits.find_point_id_gaps(zone_points(spark, data_dir))


def score_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find points whose recorded winner is inconsistent with the next point's score."""
    return zone_audits.find_invalid_score_transitions(zone_points(spark, data_dir))


def full_score_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every match's scores from its point winners and repair the rows that disagree."""
    return replay.repair_scores(zone_points(spark, data_dir))


def round_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which round codes occur and which group each maps to."""
    return zone_audits.count_by_round_code(zone_points(spark, data_dir))


def match_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find match keys that collide when the round is excluded, and count the extra fact rows."""
    return star_audits.find_pairing_key_collisions(zone_points(spark, data_dir))


def star_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema in both key forms and check keys, references and value ranges."""
    zone_path = table_path(data_dir, "zone_points")
    return star_audits.check_both_key_forms(
        spark, zone_path, new_scratch_path(spark, "stars")
    )


def point_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each point in the feed with its validity interval."""
    history = feed_audits.build_revision_history(point_feed(spark, data_dir))
    return write_and_reload(history, new_scratch_path(spark, "history"))


def feed_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, late and out-of-order feed records per day."""
    return feed_audits.audit_late_arrivals(point_feed(spark, data_dir))
