"""A weighted lexicon with exception phrases, matched by an Aho-Corasick automaton."""

from bisect import bisect_right
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick

from rallyhouse.llm.folding import TextNormaliser

STEM_WILDCARD = "*"


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, and exception phrases that suppress any match inside them.

    A term or exception is a word or phrase. A trailing `*` matches its last word as a prefix.
    """

    weights: Mapping[str, float]
    exceptions: frozenset[str] = frozenset()


class LexiconMatcher:
    """Finds all terms of a lexicon in one pass over normalised text."""

    def __init__(self, lexicon: Lexicon, normalise: TextNormaliser):
        self._automaton = ahocorasick.Automaton()
        entries = {**lexicon.weights, **dict.fromkeys(lexicon.exceptions)}
        for term, weight in entries.items():
            pattern = (
                normalise(term).rstrip()
                if term.endswith(STEM_WILDCARD)
                else normalise(term)
            )
            if pattern.strip():
                self._automaton.add_word(pattern, (len(pattern), term, weight))
        self._automaton.make_automaton()

    def hits(self, normalised: str) -> list[tuple[float, str]]:
        """Return each match's weight and term, keeping the highest weight per start position."""
        matches, exception_spans = [], []
        for end, (length, term, weight) in (
            self._automaton.iter(normalised) if self._automaton else ()
        ):
            if weight is None:
                exception_spans.append((end - length, end))
            else:
                matches.append((end - length, weight, term, end))
        exception_spans.sort()
        exception_starts = [start for start, _ in exception_spans]
        max_exception_ends = list(
            accumulate((end for _, end in exception_spans), max, initial=-1)
        )
        best_by_start = {
            start: (weight, term)
            for start, weight, term, end in sorted(matches)
            if end > max_exception_ends[bisect_right(exception_starts, start)]
        }
        return list(best_by_start.values())
