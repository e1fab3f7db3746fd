"""Byte-level BPE: encoding, incremental re-encoding after edits, and decoding.

Each operation is a single pass with no shuffle. Text is never truncated, null text is treated as
empty and yields no ids, and special tokens are encoded as ordinary text. Output columns overwrite
any of the same name; other columns, duplicate rows and empty DataFrames pass through.
"""

import base64
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyhouse.llm.frames import (
    map_values,
    slice_batches,
    text_or_empty,
    with_struct_fields,
)
from rallyhouse.llm.prefix_encoder import PrefixEncoder
from rallyhouse.sources.task_files import open_file

# The pre-tokenization regex used to train the public 50k vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class Vocabulary:
    """Token merge ranks and a pre-tokenization regex, which must have no capture groups."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if not all(bytes([byte]) in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a rank file with one Base64-encoded token and its rank per line."""
        with open_file(path) as file:
            lines = [line.split() for line in file.read().splitlines() if line]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def encode(df: DataFrame, vocabulary: Vocabulary, text_col: str = "text") -> DataFrame:
    """Add an `ids` column with the token ids of each text."""
    get_encoder = _encoder_factory(df, vocabulary)
    ids = map_values(
        text_or_empty(text_col), lambda: get_encoder().encode, "array<int>"
    )
    return df.withColumn("ids", ids)


def encode_incremental(
    df: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    former_col: str | None = None,
) -> DataFrame:
    """Add `ids` and `last_tokens`, the last token in the encoding of each byte prefix.

    If `former_col` is set, rows must include the `last_tokens` of the previous text in that column.
    Only the bytes near an append or edit are then re-encoded, with the same result as a full
    encode. Rows with null `last_tokens` are encoded from scratch.
    """
    get_encoder = _encoder_factory(df, vocabulary)

    def make_reencoder() -> Callable[[dict], tuple]:
        revise = get_encoder().revise
        return lambda row: revise(row["text"], row["former"] or "", row["table"] or [])

    last_tokens = (F.col("last_tokens") if former_col else F.lit(None)).cast(
        "array<int>"
    )
    old_text = F.when(
        last_tokens.isNotNull(), text_or_empty(former_col or text_col)
    ).alias("former")
    inputs = F.struct(
        text_or_empty(text_col).alias("text"), old_text, last_tokens.alias("table")
    )
    return with_struct_fields(
        df, map_values(inputs, make_reencoder, "ids array<int>, last_tokens array<int>")
    )


def decode(df: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids") -> DataFrame:
    """Decode ids to bytes in `decoded`; null if the array is null or has a null or unknown id."""
    tokens = _tokens_by_id(vocabulary)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (_decode_ids(ids, tokens) for ids in slice_batches(batches))

    decoded = F.arrow_udf(decode_batches, "binary")(
        F.col(ids_col).try_cast("array<int>")
    )
    return df.withColumn("decoded", decoded)


def encode_and_decode(
    df: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Encode and decode in a single UDF to avoid a second transfer of the ids to Python."""
    get_encoder = _encoder_factory(df, vocabulary)
    tokens = _tokens_by_id(vocabulary)

    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches):
            ids = pa.array(
                map(get_encoder().encode, texts.to_pylist()), pa.list_(pa.int32())
            )
            yield pa.StructArray.from_arrays(
                [ids, _decode_ids(ids, tokens)], ["ids", "decoded"]
            )

    round_trip_udf = F.arrow_udf(
        round_trip, "ids array<int>, decoded binary"
    ).asNondeterministic()
    return with_struct_fields(df, round_trip_udf(text_or_empty(text_col)))


def _tokens_by_id(vocabulary: Vocabulary) -> pa.Array:
    tokens = {rank: token for token, rank in vocabulary.ranks.items()}
    return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())


def _decode_ids(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    flat_ids = ids.flatten()
    in_range = pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(tokens)))
    token_bytes = tokens.take(pc.if_else(in_range, flat_ids, None))
    offsets = np.append(0, np.cumsum(ids.value_lengths().fill_null(0)))
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, token_bytes, mask=ids.is_null()), b""
    )


def _encoder_factory(
    df: DataFrame, vocabulary: Vocabulary
) -> Callable[[], PrefixEncoder]:
    """Return an encoder factory for tasks. Only the fixed-size vocabulary is broadcast.

    Workers reuse their copy of a broadcast across tasks, so the encoder and its cache persist too.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(dict(vars(vocabulary)))

    def get_encoder() -> PrefixEncoder:
        if "encoder" not in (worker_state := broadcast_vocab.value):
            worker_state["encoder"] = PrefixEncoder(**worker_state)
        return worker_state["encoder"]

    return get_encoder
