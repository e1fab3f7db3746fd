"""Exact deduplication within one bucket of records, using an open-addressing hash table."""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rallyhouse.llm.frames import slice_batches

TABLE_FULL = -1
# Python and hash table overhead per entry in bytes, excluding the content itself.
ENTRY_OVERHEAD = 128


@dataclass(frozen=True)
class PartitionLevel:
    """A partitioning pass: its number, hash table capacity, and whether to return retained text."""

    number: int
    bucket_bytes: int
    returns_text: bool

    def __post_init__(self) -> None:
        if self.bucket_bytes < 1:
            raise ValueError("bucket_bytes must be positive")


class ContentHashTable:
    """Assigns zero-based indices to distinct values, resolving hash collisions by content."""

    def __init__(self, capacity_bytes: int):
        self.contents: list[bytes] = []
        self._hashes: list[int] = []
        self._slots: list[int | None] = [None] * 64
        self._room = capacity_bytes

    def entry(self, content_hash: int, content: bytes) -> int:
        """Get or insert `content` and return its index, or `TABLE_FULL` if it cannot be inserted.

        The value that fills the table is accepted regardless of size, and all later inserts are
        rejected. This guarantees that all duplicates of a value get the same result.
        """
        slot = self._probe(content_hash, content)
        if self._slots[slot] is not None:
            return self._slots[slot]
        if self._room <= 0:
            return TABLE_FULL
        self._room -= len(content) + ENTRY_OVERHEAD
        self._slots[slot] = len(self.contents)
        self.contents.append(content)
        self._hashes.append(content_hash)
        if 2 * len(self.contents) > len(self._slots):
            self._grow()
        return len(self.contents) - 1

    def _probe(self, content_hash: int, content: bytes) -> int:
        slot = content_hash % len(self._slots)
        while (entry := self._slots[slot]) is not None:
            if self._hashes[entry] == content_hash and self.contents[entry] == content:
                break
            slot = (slot + 1) % len(self._slots)
        return slot

    def _grow(self) -> None:
        self._slots = [None] * (4 * len(self._slots))
        for entry, content in enumerate(self.contents):
            self._slots[self._probe(self._hashes[entry], content)] = entry


def deduplicate_bucket(
    batches: Iterator[pa.RecordBatch], level: PartitionLevel, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Mark a bucket's duplicates. Overflow rows and salted representatives stay unresolved."""
    hash_table = ContentHashTable(level.bucket_bytes)
    buffered = []
    for batch in slice_batches(batches):
        indices = map(
            hash_table.entry, batch["hash"].to_pylist(), batch["text"].to_pylist()
        )
        entries = np.fromiter(indices, np.int64)
        if (is_overflow := entries == TABLE_FULL).any():
            yield from _conform_to_schema(pa.table(batch.filter(is_overflow)), schema)
        indexed_batch = batch.drop_columns("text").append_column(
            "entry", pa.array(entries)
        )
        buffered.append(indexed_batch.filter(~is_overflow))
    rows = pa.Table.from_batches(buffered).sort_by(
        [("entry", "ascending"), ("id", "descending")]
    )
    for result in _resolve_duplicates(rows, hash_table.contents, level):
        yield from _conform_to_schema(result, schema)


def _resolve_duplicates(
    rows: pa.Table, contents: list[bytes], level: PartitionLevel
) -> Iterator[pa.Table]:
    """Yield each row's deduplication result, then one representative per salted group.

    `rows` must be sorted by entry, with the row to keep first in each group.
    """
    entries = rows["entry"].to_numpy()
    is_salted = rows["salted"].to_numpy()
    is_first = np.diff(entries, prepend=-1) != 0
    group_starts = np.flatnonzero(is_first)
    sizes = np.add.reduceat(rows["weight"].to_numpy(), group_starts)[entries]
    digests = pa.array([hashlib.sha256(content).hexdigest() for content in contents])
    bucket_key = {"level": pa.repeat(level.number, len(rows)), "bucket": rows["bucket"]}
    group_keys = pa.table(bucket_key | {"entry": entries}).to_struct_array()

    def get_texts(mask: np.ndarray) -> pa.Array:
        pairs = zip(entries.tolist(), mask.tolist(), strict=True)
        return pa.array(
            [contents[entry] if keep else None for entry, keep in pairs], pa.binary()
        )

    input_cols = {name: rows[name] for name in ("id", "carried", "weight", "ticket")}
    result_cols = {
        "keep_id": rows["id"].take(group_starts[entries]),
        "group_size": sizes,
        "kept": is_first,
        "text_sha256": digests.take(entries),
        "text": get_texts(is_first & level.returns_text),
        "awaiting": group_keys.take(pa.array(np.arange(len(rows)), mask=~is_salted)),
    }
    yield pa.table(input_cols | result_cols)
    if is_salted.any():
        group_cols = {
            "text": get_texts(is_first & is_salted),
            "weight": sizes,
            "ticket": group_keys,
        }
        yield pa.table(input_cols | group_cols).filter(is_first & is_salted)


def _conform_to_schema(rows: pa.Table, schema: pa.Schema) -> list[pa.RecordBatch]:
    """Select and cast the columns of `rows` to match `schema`, filling missing ones with nulls."""
    input_cols = dict(zip(rows.column_names, rows.columns, strict=True))
    columns = [
        input_cols.get(field.name, pa.nulls(len(rows), field.type)) for field in schema
    ]
    return pa.table(columns, schema.names).cast(schema).to_batches()
