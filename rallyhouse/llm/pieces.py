"""Pre-tokenize text into independently encoded pieces, reproducibly across installations.

Letter and number classes are pinned to Unicode 16, as in tiktoken. New releases of the `regex`
package add characters to these classes, and token ids must not depend on the installed version.
"""

import re
from collections.abc import Callable

import regex

# The code points that have become letters or numbers since Unicode 16.
_NEWER_UNICODE_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_CLASS = re.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_UNICODE_RANGES
)
# Prefilter with one wide range to reject most characters before checking the individual ranges.
_NEWER_UNICODE_PATTERN = re.compile(
    f"[{_NEWER_UNICODE_CLASS[0]}-{_NEWER_UNICODE_CLASS[-1]}](?<=[{_NEWER_UNICODE_CLASS}])"
)
_PLACEHOLDER_SYMBOL = "�"


def make_splitter(pattern: str) -> Callable[[str], list[str]]:
    """Return a function that finds all matches of `pattern` in a text."""
    compiled = regex.compile(pattern)

    def split(text: str) -> list[str]:
        if text.isascii() or not _NEWER_UNICODE_PATTERN.search(text):
            return compiled.findall(text, concurrent=False)
        masked = _NEWER_UNICODE_PATTERN.sub(_PLACEHOLDER_SYMBOL, text)
        return [
            text[match.start() : match.end()] for match in compiled.finditer(masked)
        ]

    return split
