"""Streaming incremental loads into the raw zone and the star schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rallyhouse.functions.rounds import LATE_CODES
from rallyhouse.plans.star import Star, StarSettings
from rallyhouse.plans.star_schema import build_point_fact
from rallyhouse.plans.star_upkeep import add_dimensions, in_key_order
from rallyhouse.plans.zone import open_zone
from rallyhouse.plans.zone_loads import append_new_points
from rallyhouse.streaming.runner import StreamRun


def start_ingestion(raw: DataFrame, run: StreamRun, zone_path: str) -> StreamingQuery:
    """Clean each batch and append the rows that are not already in the zone.

    Rows are deduplicated against the zone itself, so there is no streaming state to grow, and a
    batch replayed after a restart appends only the missing rows.
    """
    open_zone(raw.sparkSession, zone_path)

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        append_new_points(batch, zone_path)

    return run.start(raw, process_batch)


def start_star_load(
    points: DataFrame,
    run: StreamRun,
    star_path: str,
    late_codes: Sequence[str] | None = None,
) -> StreamingQuery:
    """Load each batch of cleaned points into the star schema: dimensions first, then facts.

    A new star schema uses `late_codes` or the defaults. An existing one keeps its stored codes.
    """
    star = Star(points.sparkSession, star_path)
    stream_id = run.identity(points.sparkSession)
    star.create_if_absent(
        StarSettings(LATE_CODES if late_codes is None else late_codes)
    )
    star.late_codes(late_codes)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        codes = star.late_codes(late_codes)
        add_dimensions(star, batch, codes)
        star.fact.append(
            in_key_order(build_point_fact(batch, codes)),
            load_id=f"{stream_id}-{batch_id}",
        )

    return run.start(points, process_batch)
