"""Language identification by error-correcting output codes (Dietterich and Bakiri, JAIR 1995).

Every language has a codeword. For each bit, a naive Bayes classifier over hashed character n-grams
separates the languages with that bit set from the rest. Decoding is loss-weighted (Escalera, Pujol
and Radeva, TPAMI 2010): a text's distance from a codeword is the sum of the classifiers' losses,
each weighted by that classifier's accuracy on that language.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyhouse.llm.characters import (
    build_category_table,
    code_points,
    normalise_word_spacing,
)
from rallyhouse.llm.frames import (
    map_values,
    slice_batches,
    text_or_empty,
    uniform_hash,
    with_struct_fields,
)
from rallyhouse.sources.scratch import materialize, materialized

UNDETERMINED = "und"
MAX_EXAMPLES = 5_000

_MAX_NGRAM_LENGTH = 4
_HASH_BITS = 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_NGRAM_BATCH_SIZE = 1 << 15
# Probability mass reserved for n-grams that do not occur in a language's training examples.
_SMOOTHING_WEIGHT = 0.05
# Up to this many languages, use an exhaustive code with one bit per binary split.
_MAX_EXHAUSTIVE_LANGUAGES = 6
_CODE_TRIALS = 200
_SLOTS_PER_CHUNK = 500
_BREAK, _MARK, _LETTER = range(3)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identifier whose matrices have one column per codeword bit.

    `code` and `trust` (the decoding weights) have a row per language; `weights` has a row per
    n-gram hash.
    """

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def generate_codewords(num_languages: int) -> np.ndarray:
    """Return well-separated rows of 1 and -1: an exhaustive code or the best of many random ones."""
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2**num_languages // 2)
        return 2 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    num_bits = math.ceil(10 * math.log2(num_languages))
    balanced_code = np.tile(np.resize([1.0, -1.0], num_languages)[:, None], num_bits)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(_CODE_TRIALS))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def fit_languages(
    docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    lang_col: str = "lang",
    text_col: str = "text",
) -> LanguageModel:
    """Fit a model on up to `max_examples` distinct full texts per language, sampled by hash.

    Rows with a null language or no letters are skipped. If no rows remain, the model always
    predicts `und`. The data collected to the driver scales with the number of languages, not texts.
    """
    class_table = _roles()
    with materialized(
        _sample_per_language(docs, max_examples, lang_col, text_col)
    ) as examples:
        languages, frequencies = _ngram_frequencies(examples, class_table)
        code = generate_codewords(len(languages))
        weights = _fit_bit_classifiers(frequencies, code)
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(weights)

        def predict_bits(text: str) -> np.ndarray:
            return (
                _margins(_ngram_hashes(text, class_table), broadcast_weights.value) > 0
            )

        predicted_bits = map_values(
            F.col("text"), lambda: predict_bits, "array<boolean>"
        ).alias("bits")
        predictions = examples.select("lang", predicted_bits).select(
            "lang", F.posexplode("bits")
        )
        positive_rates = (
            predictions.groupBy("lang", "pos")
            .agg(F.avg(F.col("col").cast("int")))
            .collect()
        )
    accuracy = np.zeros(code.shape)
    for language, bit, positive_rate in positive_rates:
        row = languages.index(language)
        accuracy[row, bit] = positive_rate if code[row, bit] > 0 else 1 - positive_rate
    accuracy += np.finfo(float).eps
    return LanguageModel(
        languages, code, weights, accuracy / accuracy.sum(axis=1, keepdims=True)
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_distance_ratio: float = 4,
    text_col: str = "text",
) -> DataFrame:
    """Add the predicted language `lang_pred`, its `score` from 0 to 1, and an `ambiguous` flag.

    A prediction is ambiguous unless the second-nearest codeword is at least `min_distance_ratio`
    times as far away as the nearest. Ties go to the first language in code point order. Text that
    is null or has no letters is `und` and ambiguous, with score 0.

    Runs in one pass without a shuffle, over full texts of any length. Existing columns with the
    same names are replaced; other columns, duplicate rows and empty inputs pass through.
    """
    class_table = _roles()
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    languages = model.languages
    code = model.code
    decoding_weights = model.trust

    def predict_language(text: str) -> tuple[str, float, bool]:
        ngrams = _ngram_hashes(text, class_table)
        if not languages or not len(ngrams):
            return UNDETERMINED, 0.0, True
        losses = np.logaddexp(0, -code * _margins(ngrams, broadcast_weights.value))
        distances = (decoding_weights * losses).sum(axis=1)
        nearest, second_nearest = np.sort(np.append(distances, math.inf))[:2].tolist()
        score = 1 / np.exp(nearest - distances).sum()
        return (
            languages[distances.argmin()],
            score,
            second_nearest < min_distance_ratio * nearest,
        )

    schema = "lang_pred string, score double, ambiguous boolean"
    return with_struct_fields(
        docs, map_values(text_or_empty(text_col), lambda: predict_language, schema)
    )


def _roles() -> np.ndarray:
    return build_category_table(
        lambda category: {"L": _LETTER, "M": _MARK}.get(category[0], _BREAK)
    )


def _ngram_hashes(text: str, class_table: np.ndarray) -> np.ndarray:
    """Return the character n-gram hashes of the lowercased words; empty if there are no letters."""
    codes = code_points(text.lower())
    char_classes = class_table.take(codes, mode="clip")
    if char_classes.max(initial=_BREAK) != _LETTER:
        return np.zeros(0, np.uint32)
    codes = normalise_word_spacing(codes, char_classes != _BREAK)
    hashes = [codes * _HASH_MULTIPLIER]
    for length in range(1, _MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] ^ codes[length:]) * _HASH_MULTIPLIER)
    return np.concatenate(hashes) >> (32 - _HASH_BITS)


def _margins(ngrams: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each classifier's margin, divided by sqrt(n-gram count) because n-grams overlap."""
    total = np.zeros(weights.shape[1])
    for start in range(0, len(ngrams), _NGRAM_BATCH_SIZE):
        batch_weights = weights.take(ngrams[start : start + _NGRAM_BATCH_SIZE], axis=0)
        total += np.ones(len(batch_weights), np.float32) @ batch_weights
    return total / math.sqrt(max(len(ngrams), 1))


def _sample_per_language(
    docs: DataFrame, max_examples: int, lang_col: str, text_col: str
) -> DataFrame:
    """Hash each language's texts into `max_examples` slots and keep the lowest hash per slot."""
    language = F.col(lang_col).cast("string")
    labelled = docs.select(
        language.alias("lang"), text_or_empty(text_col).alias("text")
    )
    language_counts = materialize(labelled.groupBy("lang").count())
    downsampled = labelled.join(language_counts, "lang").where(
        uniform_hash("text") * F.col("count") < max_examples
    )
    with_letters = downsampled.where(F.col("text").rlike(r"\p{L}"))
    slots = with_letters.groupBy(
        "lang", F.pmod(F.xxhash64("text"), F.lit(max_examples)).alias("seat")
    )
    sampled = slots.agg(F.min_by("text", F.xxhash64("text")).alias("text"))
    return sampled.select(
        "lang", "text", F.floor(F.col("seat") / _SLOTS_PER_CHUNK).alias("piece")
    )


def _ngram_frequencies(
    examples: DataFrame, class_table: np.ndarray
) -> tuple[tuple[str, ...], np.ndarray]:
    """Return the sorted languages and the relative frequency of each n-gram hash per language."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _HASH_BITS, np.int64)
        for batch in slice_batches(batches):
            ngrams = [
                _ngram_hashes(text, class_table) for text in batch["text"].to_pylist()
            ]
            counts += np.bincount(np.concatenate(ngrams), minlength=len(counts))
        observed = np.flatnonzero(counts)
        language = pa.repeat(batch["lang"][0], len(observed))
        yield pa.record_batch(
            {"lang": language, "gram": observed, "uses": counts[observed]}
        )

    schema = "lang string, gram long, uses long"
    partial_counts = examples.groupBy("lang", "piece").applyInArrow(
        count_ngrams, schema
    )
    totals = partial_counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
    by_language = totals.groupBy("lang").agg(
        F.collect_list(F.struct("gram", "uses")).alias("seen")
    )
    table = (
        by_language.select("lang", "seen.gram", "seen.uses").toArrow().sort_by("lang")
    )
    frequencies = np.zeros((len(table), 1 << _HASH_BITS), np.float32)
    for row, ngrams, ngram_counts in zip(
        frequencies, table["gram"], table["uses"], strict=True
    ):
        row[ngrams.values.to_numpy()] = (
            ngram_counts.values.to_numpy() / ngram_counts.values.to_numpy().sum()
        )
    return tuple(table["lang"].to_pylist()), frequencies


def _fit_bit_classifiers(frequencies: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Return per-bit log-likelihood ratios, centred between the two classes' closest languages."""
    weights = np.zeros((1 << _HASH_BITS, code.shape[1]), np.float32)
    smoothing = _SMOOTHING_WEIGHT / len(weights)
    for bit, is_set in enumerate(code.T > 0):
        positive, negative = (
            mask / mask.sum() @ frequencies + smoothing for mask in (is_set, ~is_set)
        )
        log_ratios = np.log(positive / negative)
        expected = frequencies @ log_ratios
        weights[:, bit] = (
            log_ratios - (expected[is_set].min() + expected[~is_set].max()) / 2
        )
    return weights
