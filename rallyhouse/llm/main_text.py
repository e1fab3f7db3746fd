"""Extract the main text of web pages with a two-pass block classifier (Pomikálek, 2011).

The first pass classifies each block independently by link density, length and stop word density.
The second resolves undecided blocks from the labels of their nearest decided neighbours.

Markup is used in two ways. Blocks in menus, footers, forms, adverts and the like are boilerplate
regardless of content. If a page marks up its article, extraction is limited to that region, its
boundaries count as good neighbours, and low stop word density leaves a block undecided instead of
rejecting it. This preserves tables, code and text in languages without a stop word list. An
unmarked page with no good blocks is assumed to be in such a language and keeps its full sentences.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyhouse.llm.frames import map_values, text_or_empty
from rallyhouse.llm.html_blocks import Block, Region, split_blocks
from rallyhouse.llm.words import STOP_WORDS

GOOD = "good"
NEARLY_GOOD = "nearly good"
FOREIGN = "foreign"
SHORT = "short"
BAD = "bad"
# Sentence terminators in Latin, Chinese, Devanagari, Arabic, Armenian and Ethiopic scripts.
_SENTENCE_TERMINATORS = tuple(".!?。！？।؟۔։።")
_CLOSING_PUNCTUATION = "\"')»”“」』"
_WORD_PUNCTUATION = ".,;:!?\"'()«»“”"


@dataclass(frozen=True)
class ExtractionRules:
    """Thresholds for the first classification pass. Lengths are in characters."""

    max_link_density: float = 0.5
    short_length: int = 70
    long_length: int = 150
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(
    pages: DataFrame, rules: ExtractionRules = ExtractionRules(), html_col: str = "html"
) -> DataFrame:
    """Add each page's main `text` (one block per line) and its length in code points, `n_chars`.

    Runs in one pass without a shuffle and never truncates a page. Null, empty and boilerplate-only
    pages yield an empty string. Existing columns with these names are overwritten; other columns,
    duplicate rows and empty tables pass through.
    """
    text = map_values(
        text_or_empty(html_col), lambda: partial(main_text, rules=rules), "string"
    )
    return pages.withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def main_text(page: str, rules: ExtractionRules = ExtractionRules()) -> str:
    """Return the text of a page's good blocks, falling back to articles nested in boilerplate."""
    text = _join_good_blocks(split_blocks(page), rules)
    return text or _join_good_blocks(split_blocks(page, frees_articles=True), rules)


def _join_good_blocks(blocks: list[Block], rules: ExtractionRules) -> str:
    labels = [classify_block(block, rules) for block in blocks]
    regions = [
        block.region
        for block, label in zip(blocks, labels, strict=True)
        if label != BAD
    ]
    scope = max(regions, default=Region.BODY)
    is_marked = scope > Region.BODY
    indices = [
        i for i, block in enumerate(blocks) if block.region == scope or not is_marked
    ]
    blocks, labels = [blocks[i] for i in indices], [labels[i] for i in indices]
    final_labels = classify_in_context(blocks, labels, edge=GOOD if is_marked else BAD)
    return "\n".join(
        blocks[i].text for i, label in enumerate(final_labels) if label == GOOD
    )


def classify_block(block: Block, rules: ExtractionRules) -> str:
    """Classify a block without context (first pass). Only `GOOD` and `BAD` are final."""
    is_marked = block.region > Region.BODY
    if block.region == Region.FURNITURE or block.link_density > rules.max_link_density:
        return BAD
    if "©" in block.text and not is_marked and len(block.text) < rules.long_length:
        return BAD
    if len(block.text) < rules.short_length or block.is_heading:
        return SHORT
    words = block.text.lower().split()
    density = sum(
        word.strip(_WORD_PUNCTUATION) in rules.stop_words for word in words
    ) / len(words)
    if density >= rules.high_stop_density and len(block.text) >= rules.long_length:
        return GOOD
    if density >= rules.low_stop_density or is_marked:
        return NEARLY_GOOD
    return FOREIGN if _ends_sentence(block) else BAD


def classify_in_context(
    blocks: Sequence[Block], labels: Sequence[str], edge: str
) -> list[str]:
    """Resolve undecided labels (second pass). `edge` is the label assumed beyond either end.

    A foreign block is kept if the page has no good blocks. A nearly good block is kept in that case
    too, or if either neighbour is good. Then a heading is kept if its next neighbour is good, and
    any other short block if both are. One good neighbour on either side is enough for a short block
    that ends a sentence or is in a marked article.
    """
    no_good_blocks = GOOD not in labels
    labels = [
        (GOOD if no_good_blocks else BAD) if label == FOREIGN else label
        for label in labels
    ]
    for i, neighbours in enumerate(_nearest_decided_labels(labels, edge)):
        if labels[i] == NEARLY_GOOD:
            labels[i] = GOOD if GOOD in neighbours or no_good_blocks else BAD
    for i, neighbours in enumerate(_nearest_decided_labels(labels, edge)):
        if labels[i] == SHORT:
            allow_one_sided = edge == GOOD or _ends_sentence(blocks[i])
            good_context = neighbours[1] == GOOD and (
                blocks[i].is_heading or neighbours[0] == GOOD
            )
            labels[i] = (
                GOOD
                if good_context or (allow_one_sided and GOOD in neighbours)
                else BAD
            )
    return labels


def _ends_sentence(block: Block) -> bool:
    return block.text.rstrip(_CLOSING_PUNCTUATION).endswith(_SENTENCE_TERMINATORS)


def _nearest_decided_labels(labels: list[str], edge: str) -> list[tuple[str, str]]:
    """Return the nearest `GOOD` or `BAD` label before and after each undecided block."""

    def forward_fill(previous: str, label: str) -> str:
        return label if label in (GOOD, BAD) else previous

    before, after = (
        list(accumulate(seq, forward_fill, initial=edge))
        for seq in (labels, labels[::-1])
    )
    return list(zip(before[1:], reversed(after[1:]), strict=True))
