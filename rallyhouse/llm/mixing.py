"""Mix sources according to target weights, in fixed-size token blocks.

1. Concatenate each source's documents in pseudorandom order and split them into blocks.
2. Sample each output shard's per-source block counts from a multinomial distribution.
3. Map each source's slots to blocks with a new permutation in every epoch, so blocks are sampled
   without replacement within an epoch.
4. Join slots to blocks by index.

The plan holds only ids and offsets. Tokens are shuffled only when blocks or documents are needed.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rallyhouse.llm.frames import document_key, deduplicate_by_key
from rallyhouse.llm.mix_targets import with_targets
from rallyhouse.llm.numbering import permuted, with_offsets
from rallyhouse.llm.words import WHITESPACE_PATTERN, WORD_PATTERN
from rallyhouse.operators.joins import join_null_safe
from rallyhouse.session import shuffle_partitions
from rallyhouse.sources.scratch import materialize

# Cumulative sums over documents and draws are split into sections to avoid skew on large sources.
_SECTIONS_PER_PARTITION = 2
_SHARDS_PER_SECTION = 10_000


@dataclass(frozen=True)
class MixConfig:
    """Token budget (as a multiple of the corpus size), per-source epoch cap and output layout."""

    budget: float = 1.0
    max_epochs: float = 3
    block_tokens: int = 2048
    shard_blocks: int = 8192
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.budget, self.max_epochs, self.seed) < 0:
            raise ValueError("budget, max_epochs and seed must not be negative")
        if min(self.block_tokens, self.shard_blocks) < 1:
            raise ValueError("block_tokens and shard_blocks must be at least 1")


class Mix:
    """A sampling plan for `docs`. `weights` must have the same source column and a `weight`.

    Content is either a token array or text, which is tokenized into words. Each source contributes
    its target rounded down to whole tokens. The plan is independent of how `docs` is partitioned.

    Null is treated as a regular source. Missing, null, negative and non-finite weights contribute
    nothing, and multiple weights for a source are summed. Null or empty content has no tokens and
    is never sampled; long content spans several blocks. Rows are deduplicated on id, source and
    content; ids may otherwise repeat or be null. Other columns may have any name. Empty input
    produces empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        config: MixConfig = MixConfig(),
        id_col: str = "doc_id",
        source_col: str = "source",
        content_col: str = "text",
    ):
        self._docs = docs
        self._id_col = id_col
        self._content_col = content_col
        self._is_text = not isinstance(
            docs.select(content_col).schema[0].dataType, ArrayType
        )
        source = F.struct(F.isnull(source_col), source_col)
        self._key = document_key(id_col, source, content_col)
        size = F.coalesce(
            F.array_size(self._tokens(F.col(content_col))), F.lit(0)
        ).cast("long")
        doc_sizes = docs.select(self._key, source_col, size).toDF(
            "key", "source", "size"
        )
        doc_sizes = materialize(doc_sizes.distinct())
        source_weights = weights.select(source_col, "weight").toDF("source", "weight")
        self._sources = _plan_sources(doc_sizes, source_weights, config)
        self._documents = join_null_safe(doc_sizes, self._sources, ["source"], "inner")
        self._spans = _spans(self._documents, _slots(self._sources, config), config)

    def usage(self) -> DataFrame:
        """Return each document's id, `size`, `source_size`, source `target` and tokens `taken`."""
        token_counts = self._spans.groupBy("key").agg(F.sum("length").alias("taken"))
        return self._documents.join(token_counts, "key", "left").select(
            F.col("key.id").alias(self._id_col),
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "source",
        )

    def blocks(self) -> DataFrame:
        """Return the mixed token blocks as `shard`, `slot`, `source` and `tokens`.

        A block is partial only where its source ends or reaches its target.
        """
        span = F.struct("source_no", "shard", "slot", "place", "start", "length")
        spans = self._spans.groupBy("key").agg(F.collect_list(span).alias("spans"))
        docs = deduplicate_by_key(self._docs, self._key).join(spans, "key")
        slices = docs.select(
            self._tokens(F.col("row")[self._content_col]).alias("all"), "spans"
        )
        tokens = _slice_tokens(F.col("all"), F.col("span")).alias("tokens")
        slices = slices.select("all", F.explode("spans").alias("span")).select(
            "span.*", tokens
        )
        merged = F.flatten(
            F.array_sort(F.collect_list(F.struct("place", "tokens")))["tokens"]
        )
        blocks = slices.groupBy("shard", "slot", "source_no").agg(
            merged.alias("tokens")
        )
        return blocks.join(self._sources, "source_no").select(
            "shard", "slot", "source", "tokens"
        )

    def documents(self) -> DataFrame:
        """Return each row of `docs` once per epoch that samples it, with the sampled content.

        Content is unchanged unless a source's last epoch samples only some of its blocks.
        """
        spans = F.array_sort(F.collect_list(F.struct("start", "length"))).alias("spans")
        is_complete = (F.sum("length") == F.max("size")).alias("whole")
        epoch_spans = self._spans.groupBy("key", "epoch").agg(spans, is_complete)
        content = F.col("row")[self._content_col]
        docs = deduplicate_by_key(self._docs, self._key).join(epoch_spans, "key")
        docs = docs.withColumn(
            "all",
            F.when(
                ~F.col("whole"),
                self._tokens(content, WORD_PATTERN + WHITESPACE_PATTERN),
            ),
        )
        sliced = F.flatten(
            F.transform("spans", lambda span: _slice_tokens(F.col("all"), span))
        )
        sliced = F.array_join(sliced, "") if self._is_text else sliced
        sampled_content = F.when(F.col("whole"), content).otherwise(sliced)
        row = F.col("row").withField(f"`{self._content_col}`", sampled_content)
        return docs.select(row.alias("row")).select("row.*")

    def _tokens(self, content: Column, pattern: str = WORD_PATTERN) -> Column:
        return (
            F.regexp_extract_all(content, F.lit(pattern), 0)
            if self._is_text
            else content
        )


def _slice_tokens(tokens: Column, span: Column) -> Column:
    return F.slice(tokens, (span["start"] + 1).cast("int"), span["length"].cast("int"))


def _plan_sources(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's `target`, integer token `quota` and required number of `slots`."""
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    valid_weights = weights.where((F.col("weight") > 0) & (F.col("weight") < math.inf))
    summed = valid_weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weighted = join_null_safe(source_sizes, summed, ["source"], "left").fillna(
        {"weight": 0}
    )
    numbered = materialize(
        weighted.withColumn("source_no", F.monotonically_increasing_id())
    )
    sources = with_targets(numbered, config.budget, config.max_epochs).withColumns(
        {
            "quota": F.floor("target"),
            "blocks": F.ceil(F.col("source_size") / config.block_tokens),
            "source_seed": F.xxhash64(F.lit(config.seed), "source"),
        }
    )
    full_epochs = F.expr("quota DIV source_size")
    remainder = F.col("quota") % F.col("source_size")
    slots = full_epochs * F.col("blocks") + F.ceil(remainder / config.block_tokens)
    return sources.withColumn("slots", F.when(F.col("quota") > 0, slots).otherwise(0))


def _allocate_shard_slots(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Assign each `shard` a range of each source's slots, from `first` to `last` inclusive.

    Random sampling alone would not meet the quotas exactly, so draws beyond a source's slot count
    are discarded and any shortfall is filled by appending as many shards as needed.
    """
    active = sources.where(F.col("slots") > 0).select(
        "source_no", "source_seed", "slots"
    )
    n_sources, n_slots = active.agg(
        F.count("*"), F.coalesce(F.sum("slots"), F.lit(0))
    ).first()
    draw_counts = materialize(_multinomial_counts(active, n_sources, n_slots, config))
    sectioned = draw_counts.withColumn(
        "section", F.expr(f"shard DIV {_SHARDS_PER_SECTION}")
    )
    sampled_ranges = with_offsets(sectioned, ["source_no"], ["shard"], "drawn").select(
        "source_no",
        "shard",
        F.col("offset").alias("first"),
        (F.least(F.col("offset") + F.col("drawn"), "slots") - 1).alias("last"),
    )
    draw_totals = draw_counts.groupBy("source_no").agg(F.sum("drawn").alias("given"))
    deficits = active.join(draw_totals, "source_no", "left").fillna({"given": 0})
    deficits = deficits.withColumn("owed", F.col("slots") - F.col("given")).where(
        F.col("owed") > 0
    )
    start = F.col("given") + F.col("piece") * config.shard_blocks - F.col("offset")
    trailing_ranges = _assign_chunk_offsets(
        deficits, "owed", config.shard_blocks
    ).select(
        "source_no",
        F.col("piece") + math.ceil(n_slots / config.shard_blocks),
        F.greatest(start, "given"),
        F.least(start + config.shard_blocks, "slots") - 1,
    )
    return sampled_ranges.where(F.col("first") <= F.col("last")).union(trailing_ranges)


def _multinomial_counts(
    sources: DataFrame, n_sources: int, n_slots: int, config: MixConfig
) -> DataFrame:
    """Sample multinomial counts (`drawn`) per `shard` and source, over `n_slots` total slots.

    Each source covers an interval as wide as its slot count, and each shard position draws a value
    uniformly across all intervals. A binned range join matches draws to sources, so the cost is
    not multiplied by the number of sources.
    """
    spark = sources.sparkSession
    bin_size = 1 + n_slots // (1 + n_sources * shuffle_partitions(spark))
    intervals = materialize(_assign_chunk_offsets(sources, "slots", bin_size))
    draws = spark.range(0, n_slots, 1, shuffle_partitions(spark)).select(
        F.expr(f"id DIV {config.shard_blocks}").alias("shard"),
        F.pmod(F.xxhash64(F.lit(config.seed), "id"), F.lit(n_slots)).alias("ticket"),
    )
    joined = draws.withColumn("piece", F.expr(f"ticket DIV {bin_size}")).join(
        intervals, "piece"
    )
    matched = joined.where(
        (F.col("ticket") - F.col("offset")).between(0, F.col("slots") - 1)
    )
    return matched.groupBy("source_no", "slots", "shard").agg(
        F.count("*").alias("drawn")
    )


def _assign_chunk_offsets(
    sources: DataFrame, size_col: str, chunk_size: int
) -> DataFrame:
    """Add each source's cumulative `offset` and emit one row per chunk (`piece`) it overlaps."""
    sectioned = sources.withColumn(
        "section", _hash_section(sources, F.col("source_seed"))
    )
    offsets = with_offsets(sectioned, [], ["source_seed", "source_no"], size_col)
    return offsets.withColumn("piece", F.explode(_chunk_indices(size_col, chunk_size)))


def _hash_section(df: DataFrame, hash_value: Column) -> Column:
    """Bucket by the leading bits of a hash, preserving hash order for any number of sections."""
    n_sections = _SECTIONS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    return F.shiftright(hash_value, 64 - n_sections.bit_length())


def _chunk_indices(size_col: str, chunk_size: int) -> Column:
    return F.expr(
        f"sequence(offset DIV {chunk_size}, (offset + {size_col} - 1) DIV {chunk_size})"
    )


def _slots(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Map each `shard` and `slot` to a source `block`, `epoch` and remaining quota (`room`).

    Only full blocks are permuted. A source's partial block comes last in every epoch, so a slot's
    token offset can be derived from its index.
    """
    ranges = _allocate_shard_slots(sources, config).join(sources, "source_no")
    # Set the partition count explicitly, or Spark would coalesce based on the pre-explode size.
    repartitioned = ranges.repartition(
        shuffle_partitions(sources.sparkSession), "shard"
    )
    slots = repartitioned.withColumn("turn", F.explode(F.sequence("first", "last")))
    epoch = F.expr("turn DIV blocks")
    index = F.col("turn") % F.col("blocks")
    full_blocks = F.expr(f"source_size DIV {config.block_tokens}")
    permuted_index = permuted(index, full_blocks, F.xxhash64("source_seed", epoch))
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64("source_seed", "turn")
    )
    return slots.select(
        "shard",
        (F.row_number().over(shard_window) - 1).alias("slot"),
        "source_no",
        F.when(index < full_blocks, permuted_index).otherwise(index).alias("block"),
        epoch.alias("epoch"),
        (
            F.col("quota") - epoch * F.col("source_size") - index * config.block_tokens
        ).alias("room"),
    )


def _spans(documents: DataFrame, slots: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each slot's token spans: `length`, document offset `start`, block offset `place`."""
    sort_hash = F.xxhash64(F.lit(config.seed), "key")
    section = _hash_section(documents, sort_hash).alias("section")
    non_empty = documents.where(F.col("size") > 0)
    non_empty = non_empty.select(
        "key", "source_no", "size", sort_hash.alias("lot"), section
    )
    packed = with_offsets(non_empty, ["source_no"], ["lot", "key"], "size")
    block_size = config.block_tokens
    blocks = _chunk_indices("size", block_size)
    joined = packed.withColumn("block", F.explode(blocks)).join(
        slots, ["source_no", "block"]
    )
    shift = F.col("offset") - F.col("block") * block_size
    pos = F.greatest(shift, F.lit(0))
    end = F.least(shift + F.col("size"), "room", F.lit(block_size))
    spans = joined.withColumns(
        {"place": pos, "start": pos - shift, "length": end - pos}
    )
    return spans.where(F.col("length") > 0)
