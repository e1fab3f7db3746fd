"""Small test tables and reference implementations of the operators. All texts are synthetic."""

import random
from collections.abc import Callable, Hashable, Iterable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rallyhouse.sources.literals import create_literal_table

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "id",
    "score",
    "predicted",
    "size",
    "hash",
    "ids",
    "_",
    "a.b",
)
LONG_TEXT = " ".join(f"word{i % 9973}" for i in range(70_000))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 + 34",
    "naïve 😀 日本語\x00",
    "same",
    "same",
    LONG_TEXT,
]

_SYLLABLES = "ba ke li mo nu ra se ti vo wu an el is or".split()
_STOP_WORDS = "the of and to in a is that".split()


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    return create_literal_table(spark, rows, StructType.fromDDL(schema_ddl))


def make_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def generate_prose(seed: int, num_words: int = 120) -> str:
    """Generate sentences of synthetic words mixed with real stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(_STOP_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))

    sentence_lengths = [min(12, num_words - start) for start in range(0, num_words, 12)]
    return " ".join(
        " ".join(generate_word() for _ in range(n)).capitalize() + "."
        for n in sentence_lengths
    )


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_edges(values: dict, has_edge: Callable) -> list[tuple]:
    return [
        (a, b) for a, b in combinations(values, 2) if has_edge(values[a], values[b])
    ]
