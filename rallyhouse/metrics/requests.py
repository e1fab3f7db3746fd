"""Batch analysts' filtered count requests to avoid one scan per request.

A request specifies a year, round scope, serve and rally pattern. Each resolves to a standard
counter or a substring match on the first serve's code, and identical filters are deduplicated.
Points in the requested years and rounds are scanned once and joined to their partition's filters.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyhouse.functions.rally import UNFORCED_ERROR
from rallyhouse.functions.rates import total
from rallyhouse.functions.rounds import ALL_ROUNDS, ROUND_GROUPS
from rallyhouse.metrics.counters import CODE_COUNTERS, counter_conditions
from rallyhouse.operators.joins import join_null_safe
from rallyhouse.schemas import FACT_PARTITION_COLUMNS, REQUEST_SCHEMA
from rallyhouse.sources.literals import create_literal_table

# Reserved patterns that select the serve-and-volley or approach rule instead of a substring match.
VOLLEY_RULE = "COMPLEX_VOLLEY"
APPROACH_RULE = "COMPLEX_APPROACH"

_COUNTERS = (*CODE_COUNTERS, "approaches_player1")
_COUNTER_BITS = {name: 1 << index for index, name in enumerate(_COUNTERS)}


def create_single_request(
    spark: SparkSession,
    query_type: str,
    year: int,
    scope: str = ALL_ROUNDS,
    pattern: str | None = None,
    second_serve: bool = False,
) -> DataFrame:
    """Create a DataFrame containing a single request."""
    request = (1, query_type, year, scope, pattern, second_serve)
    return create_literal_table(spark, [request], REQUEST_SCHEMA)


def compute_requested_counts(requests: DataFrame, points: DataFrame) -> DataFrame:
    """Count the points matching each request. `points` must have `year` and `round_group`."""
    scope = F.col("target_round")
    round_groups = F.when(scope.isin(*ROUND_GROUPS), F.array(scope)).otherwise(
        F.lit(list(ROUND_GROUPS))
    )
    return _count_matching_points(_expand_requests(requests, round_groups), points)


def compute_requested_counts_all_rounds(
    requests: DataFrame, points: DataFrame
) -> DataFrame:
    """Count the points matching each request, ignoring round scope, which raw records lack."""
    all_rounds = F.lit(ALL_ROUNDS)
    request_filters = _expand_requests(requests, F.array(all_rounds))
    return _count_matching_points(
        request_filters, points.withColumn("round_group", all_rounds)
    )


def _count_matching_points(request_filters: DataFrame, points: DataFrame) -> DataFrame:
    distinct_filters = request_filters.drop("request_id").distinct()
    partition_values = request_filters.agg(
        *[F.collect_set(name) for name in FACT_PARTITION_COLUMNS]
    ).first()
    for name, values in zip(FACT_PARTITION_COLUMNS, partition_values, strict=True):
        points = points.where(F.col(name).isin(sorted(values)))
    conditions = counter_conditions(_COUNTERS)
    bitmask = sum(
        F.when(conditions[name], bit).otherwise(0)
        for name, bit in _COUNTER_BITS.items()
    )
    flagged_points = points.select(
        *FACT_PARTITION_COLUMNS, "first_srv", bitmask.alias("passed")
    )
    matches_filter = (F.col("passed").bitwiseAND(F.col("bit")) > 0) | F.contains(
        "first_srv", "text"
    )
    matching_points = flagged_points.join(
        distinct_filters, list(FACT_PARTITION_COLUMNS)
    ).where(matches_filter)
    filter_counts = matching_points.groupBy(*distinct_filters.columns).count()
    request_counts = join_null_safe(
        request_filters, filter_counts, distinct_filters.columns, "left"
    )
    return request_counts.groupBy("request_id").agg(total("count").alias("points"))


def _expand_requests(requests: DataFrame, round_groups: Column) -> DataFrame:
    """Explode each request into one row per round group, with its counter `bit` or match `text`."""
    bit_by_counter = F.map_from_arrays(
        F.lit(list(_COUNTER_BITS)), F.lit(list(_COUNTER_BITS.values()))
    )
    return requests.withColumn("bit", bit_by_counter[_resolve_counter_name()]).select(
        "request_id",
        F.col("target_year").alias("year"),
        F.explode(round_groups).alias("round_group"),
        "bit",
        F.when(F.isnull("bit"), F.col("rally_pattern")).alias("text"),
    )


def _resolve_counter_name() -> Column:
    """Return the request's counter name, or null if it is a substring match."""
    query_type = F.col("query_type")
    pattern = F.col("rally_pattern")
    is_second_serve = F.col("is_second_serve")
    is_volley = pattern == VOLLEY_RULE
    is_approach = pattern == APPROACH_RULE
    return (
        F.when(is_second_serve & (pattern == UNFORCED_ERROR), "second_serve_errors")
        .when(is_second_serve, "second_serves")
        .when(pattern.isNull() | (pattern == ""), "points")
        .when(is_volley & (query_type == "Q4_NUM"), "sv_volleys")
        .when(is_volley & query_type.contains("Q4"), "sv_attempts")
        .when(is_approach & query_type.contains("Q6_NUM"), "approaches_player1")
        .when(is_approach & query_type.contains("Q6"), "approaches")
    )
