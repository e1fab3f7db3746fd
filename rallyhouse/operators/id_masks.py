"""Bitmask operations for analysing consecutive ids without sorting rows.

Each group's ids are bucketed into words of 32 ids, and a set of ids is encoded as one mask per
word. Masks are ordinary aggregates, so map-side aggregation reduces the row count about 30x
before the shuffle, large groups are distributed across many words, and duplicate ids collapse
into a single bit.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from rallyhouse.functions.keys import FINGERPRINT_COLUMNS, fingerprint
from rallyhouse.operators.ordered_groups import build_ordered_groups
from rallyhouse.sources.scratch import materialize

IDS_PER_WORD = 32


def group_by_word(df: DataFrame, keys: Sequence[str], id_column: str) -> GroupedData:
    """Group by `keys` and `word` (the word's lowest id) for use with the mask aggregates below."""
    with_slot = df.withColumn("_slot", F.pmod(id_column, IDS_PER_WORD))
    return with_slot.groupBy(
        *keys, (F.col(id_column).cast("long") - F.col("_slot")).alias("word")
    )


def id_mask_where(condition: Column | bool = True) -> Column:
    """Return the mask of ids with at least one row matching `condition`."""
    return F.zeroifnull(F.bit_or(F.when(F.lit(condition), _slot_bit())))


def duplicate_id_mask() -> Column:
    """Return the mask of ids that occur in more than one row."""
    bits = [
        f"if(count_if(_slot = {slot}) > 1, {2**slot}L, 0L)"
        for slot in range(IDS_PER_WORD)
    ]
    return F.expr(" | ".join(bits))


def split_duplicates(
    df: DataFrame, keys: Sequence[str], id_column: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with unique and duplicate ids within their group, dropping null ids.

    Words containing duplicates are materialized, so Spark knows their size and shuffles `df`
    only if they are too large to broadcast.
    """
    keyed = df.where(F.isnotnull(id_column)).withColumns(fingerprint(keys))
    masks = group_by_word(keyed, FINGERPRINT_COLUMNS, id_column).agg(
        duplicate_id_mask().alias("mask")
    )
    duplicate_masks = materialize(masks.where(F.col("mask") != 0))
    slot = F.pmod(id_column, IDS_PER_WORD)
    is_duplicate = [
        keyed[name] == duplicate_masks[name] for name in FINGERPRINT_COLUMNS
    ] + [
        F.col(id_column).cast("long") - slot == duplicate_masks["word"],
        F.getbit(duplicate_masks["mask"], slot) == 1,
    ]
    unique_df, duplicate_df = (
        keyed.join(duplicate_masks, is_duplicate, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.drop(*FINGERPRINT_COLUMNS), duplicate_df.drop(*FINGERPRINT_COLUMNS)


def mask_difference(mask: Column, other: Column) -> Column:
    """Return the mask of ids that are in `mask` but not in `other`."""
    return mask.bitwiseAND(F.bitwise_not(other))


def with_previous_word(
    masks: DataFrame, keys: Sequence[str], mask_columns: Sequence[str]
) -> DataFrame:
    """Widen each mask column with the previous word's bits, for use with `shift_mask`."""
    offset = F.col("offset")
    exploded = masks.withColumn("offset", F.explode(F.lit([0, IDS_PER_WORD])))
    widened_masks = [
        F.expr(f"bit_or(shiftleft({name}, {IDS_PER_WORD} - offset)) AS {name}")
        for name in mask_columns
    ]
    return exploded.groupBy(*keys, (F.col("word") + offset).alias("word")).agg(
        *widened_masks
    )


def shift_mask(widened_mask: Column, offset: int) -> Column:
    """Return the mask of this word's ids for which `id - offset` is set in `widened_mask`."""
    if not 0 <= offset <= IDS_PER_WORD:
        raise ValueError(f"cannot look back {offset} ids")
    return F.shiftrightunsigned(widened_mask, IDS_PER_WORD - offset).bitwiseAND(
        2**IDS_PER_WORD - 1
    )


def find_runs_in_words(
    masks: DataFrame, keys: Sequence[str], mask_column: str
) -> DataFrame:
    """Return the `first` and `last` id of each run in the mask. Runs end at word boundaries."""
    mask, slot = F.col(mask_column), F.col("_slot")
    run_starts = mask_difference(mask, F.shiftleft(mask, 1))
    # Adding a run's lowest bit propagates a carry through the run, clearing exactly its bits.
    length = F.bit_count(mask_difference(mask, mask + _slot_bit()))
    first = F.col("word") + slot
    return (
        masks.withColumn(
            "_slot", F.explode(F.sequence(F.lit(0), F.lit(IDS_PER_WORD - 1)))
        )
        .where(F.getbit(run_starts, slot) == 1)
        .select(*keys, first.alias("first"), (first + length - 1).alias("last"))
    )


def compute_run_lengths(
    masks: DataFrame, keys: Sequence[str], mask_column: str
) -> DataFrame:
    """Return the `length` of each maximal run of consecutive ids. Reads `masks` more than once.

    Only runs that touch a word boundary can span multiple words, so only those are shuffled.
    """
    first, last = F.col("first"), F.col("last")
    runs = find_runs_in_words(masks, keys, mask_column).withColumn(
        "length", last - first + 1
    )
    at_boundary = (first % IDS_PER_WORD == 0) | ((last + 1) % IDS_PER_WORD == 0)
    # Gaps and islands: all segments of a run have the same number of missing ids before them.
    merged_runs = (
        build_ordered_groups(runs.where(at_boundary), keys, ["first"])
        .with_earlier_sum("ids_before", "length")
        .rows.groupBy(*keys, (first - F.col("ids_before")).alias("skipped"))
        .agg(F.sum("length").alias("length"))
    )
    return (
        runs.where(~at_boundary)
        .select(*keys, "length")
        .unionByName(merged_runs.drop("skipped"))
    )


def _slot_bit() -> Column:
    return F.expr("shiftleft(1L, _slot)")
