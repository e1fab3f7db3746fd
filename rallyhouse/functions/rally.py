"""Parsing for rally codes such as `4+b28v1*`: serve, one letter per stroke, modifiers, outcome.

All matching is literal and case-sensitive, with no trimming. A null code returns null, which
filters and conditional counts treat as false.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Forehand and backhand letters for drive, slice, volley, overhead, drop shot, lob, half-volley
# and swinging volley, then trick shot and unknown stroke.
STROKE_LETTERS = "fbrsvzopuylmhijktq"
# Volleys, overheads and swinging volleys.
VOLLEY_LETTERS = "vzopjk"
SLICE_LETTERS = "rs"
# Net, wide, deep, wide and deep, foot fault.
FAULT_LETTERS = "nwdxg"
WINNER, UNFORCED_ERROR, FORCED_ERROR = "*", "@", "#"
LET, APPROACH = "c", "+"


def has_any_tag(code: Column, tags: str) -> Column:
    """Check whether the code contains any of the characters in `tags`."""
    return reduce(or_, (code.contains(tag) for tag in tags))


def is_serve_volley(code: Column, position: int = 2) -> Column:
    """Check for the approach marker at `position`. The default misses codes with a leading let."""
    return F.substring(code, position, 1) == APPROACH


def reaches_volley(code: Column, position: int = 2) -> Column:
    """Check whether a serve-and-volley attempt includes a volley or overhead by either player."""
    return is_serve_volley(code, position) & has_any_tag(code, VOLLEY_LETTERS)


def is_ace(code: Column) -> Column:
    """Check whether the code is an ace: any lets, a direction, an optional `+`, then `*`."""
    return code.rlike(r"\Ac*[0-9]\+?\*\z")


def played_rally() -> Column:
    """Return the second serve's rally code if present, otherwise the first serve's."""
    return F.coalesce("second_srv", "first_srv")


def serve_number() -> Column:
    """Return the serve on which the point was played, 1 or 2."""
    return F.when(F.isnull("second_srv"), 1).otherwise(2)


def stroke_letters(code: Column) -> Column:
    """Strip the code down to one letter per stroke after the serve."""
    return F.regexp_replace(code, f"[^{STROKE_LETTERS}]+", "")


def stroke_count(code: Column) -> Column:
    """Count the strokes after the serve."""
    return F.length(stroke_letters(code))


def marked_strokes(code: Column) -> Column:
    """Extract an array of strokes, each a letter followed by its modifiers."""
    return F.regexp_extract_all(
        code, F.lit(f"[{STROKE_LETTERS}][^{STROKE_LETTERS}]*"), 0
    )


def letter_ngrams(letters: Column, length: int) -> Column:
    """Extract an array of all overlapping character n-grams of the given length."""
    return F.regexp_extract_all(letters, F.lit(f"(?=(.{{{length}}}))"), 1)


def hit_by_server(stroke_no: Column) -> Column:
    """Check whether the server hit the stroke. The return is 1, so the server's are even."""
    return stroke_no % 2 == 0
