"""Learning a lexicon's terms, weights and exceptions from labelled, normalised texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyhouse.llm.frames import slice_batches
from rallyhouse.llm.lexicon import STEM_WILDCARD, Lexicon
from rallyhouse.sources.scratch import materialized

_STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
# Cap a term's count per text so that one repetitive text cannot dominate.
_MAX_TERM_COUNT_PER_TEXT = 3
# Minimum toxic-to-clean frequency ratio and log-likelihood score for a term to be selected.
_MIN_RATIO = 12
_MIN_EVIDENCE = 10
# The frequency ratio at which a term gets half the maximum weight.
_HALF_WEIGHT_RATIO = 40
# A stem is redundant if one longer term accounts for this fraction of its occurrences.
_REDUNDANCY_THRESHOLD = 0.9
_MIN_EXCEPTION_COUNT = 3


def learn_lexicon(examples: DataFrame, max_terms: int) -> Lexicon:
    """Learn the words and stems that predict `label` 1 from rows of `folded` text and `weight`.

    Selects the top `max_terms` terms by log-likelihood, plus up to `max_terms` exceptions: words
    that match a selected stem but are typical of clean text. Returns an empty lexicon unless both
    labels are present.
    """
    partial_counts = examples.select("folded", "label", "weight").mapInArrow(
        _count_terms, "term string, toxic double, clean double"
    )
    sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    with materialized(partial_counts.groupBy("term").agg(*sums)) as term_counts:
        total_toxic, total_clean = term_counts.agg(*sums).first()
        if not total_toxic or not total_clean:
            return Lexicon({})
        toxic, clean = F.col("toxic"), F.col("clean")
        expected = (toxic + clean) / (total_toxic + total_clean)
        log_likelihood = sum(
            F.when(count > 0, count * F.log(count / total / expected)).otherwise(0)
            for count, total in ((toxic, total_toxic), (clean, total_clean))
        )
        scored_terms = term_counts.withColumn(
            "ratio", toxic / total_toxic / ((clean + 1) / total_clean)
        )
        candidates = scored_terms.where(
            (F.col("ratio") >= _MIN_RATIO) & (log_likelihood >= _MIN_EVIDENCE)
        )
        top_terms = candidates.orderBy(log_likelihood.desc(), "term").take(max_terms)
        selected_terms = _drop_redundant_stems(
            {row.term: row.toxic for row in top_terms}
        )
        weights = {
            row.term: row.ratio / (row.ratio + _HALF_WEIGHT_RATIO)
            for row in top_terms
            if row.term in selected_terms
        }
        return Lexicon(weights, _find_exception_words(scored_terms, weights, max_terms))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-batch weighted counts of each word and stem in toxic and clean texts."""
    for batch in slice_batches(batches):
        tokens = pc.split_pattern(batch["folded"], " ")
        token_rows = pc.list_parent_indices(tokens).to_numpy()
        encoded = tokens.flatten().dictionary_encode()
        words = encoded.dictionary
        word_ids = encoded.indices.to_numpy()
        weights, is_toxic = batch["weight"].to_numpy(), batch["label"].to_numpy() == 1
        for length in (None, *_STEM_LENGTHS):
            term_strings = words
            if length:
                stems = pc.utf8_slice_codeunits(words, 0, length)
                term_strings = pc.binary_join_element_wise(stems, STEM_WILDCARD, "")
            is_long_enough = pc.utf8_length(words).to_numpy()[word_ids] >= (length or 1)
            terms = term_strings.dictionary_encode()
            pair_keys = (
                terms.indices.to_numpy().astype(np.int64)[word_ids] * len(batch)
                + token_rows
            )
            unique_keys, counts = np.unique(
                pair_keys[is_long_enough], return_counts=True
            )
            term_ids, row_ids = np.divmod(unique_keys, len(batch))
            weighted_counts = (
                np.minimum(counts, _MAX_TERM_COUNT_PER_TEXT) * weights[row_ids]
            )
            toxic, clean = (
                np.bincount(
                    term_ids, weighted_counts * mask[row_ids], len(terms.dictionary)
                ).astype(float)
                for mask in (is_toxic, ~is_toxic)
            )
            term_counts = pa.record_batch(
                {"term": terms.dictionary, "toxic": toxic, "clean": clean}
            )
            yield term_counts.filter(toxic + clean > 0)


def _drop_redundant_stems(term_counts: dict[str, float]) -> set[str]:
    redundant = {
        stem
        for term, count in term_counts.items()
        for stem in (
            term.rstrip(STEM_WILDCARD)[:length] + STEM_WILDCARD
            for length in _STEM_LENGTHS
        )
        if stem != term
        and stem in term_counts
        and count >= _REDUNDANCY_THRESHOLD * term_counts[stem]
    }
    return term_counts.keys() - redundant


def _find_exception_words(
    scored_terms: DataFrame, weights: dict[str, float], max_exceptions: int
) -> frozenset[str]:
    stems = [term for term in weights if term.endswith(STEM_WILDCARD)]
    prefixes = [
        F.concat(F.left("term", F.lit(n)), F.lit(STEM_WILDCARD)) for n in _STEM_LENGTHS
    ]
    clean_words = scored_terms.where(
        ~F.col("term").endswith(STEM_WILDCARD)
        & (F.col("clean") >= _MIN_EXCEPTION_COUNT)
        & (F.col("ratio") < _MIN_RATIO**0.5)
    )
    stemmed = clean_words.withColumn("stem", F.explode(F.array(*prefixes)))
    false_positives = (
        stemmed.where(F.col("stem").isin(stems)).select("term", "clean").distinct()
    )
    return frozenset(
        row.term
        for row in false_positives.orderBy(F.desc("clean"), "term").take(max_exceptions)
    )
