"""Expressions for parsing CSV lines stored in a string column.

`from_csv` parses a line against a fixed schema and does not report its field count, which audits
and header checks need. These expressions use the file reader's dialect: comma delimiters, double
quotes around fields, and a backslash to escape a quote or another backslash inside quotes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rallyhouse.schemas import HEADER_NAMES

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_FIELD_AND_COMMA = r'(?s)("(?:[^"\\]++|\\.)*+"|[^,]*+),'
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# A Unicode noncharacter, reserved for internal application use.
_ESCAPE = "\ufdd0"
_ESCAPE_SEQUENCES = {_ESCAPE: f"{_ESCAPE}e", "\n": f"{_ESCAPE}n", "\r": f"{_ESCAPE}r"}


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only spaces."""
    return F.trim(line) == ""


def split_fields(line: Column) -> Column:
    """Split a line into an array of unquoted, untrimmed fields. Empty fields are empty strings."""
    tokens = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return F.when(line.contains('"'), F.transform(tokens, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    content = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(is_quoted, F.regexp_replace(content, r'\\(["\\])', "$1")).otherwise(
        field
    )


def strict_int(text: Column) -> Column:
    """Parse digits with an optional sign as a 32-bit integer; return null for anything else."""
    # The cast enforces this format, but only after trimming whitespace and control characters.
    unpadded = F.left(text, F.lit(1)).between("+", "9") & F.right(
        text, F.lit(1)
    ).between("0", "9")
    return F.when(unpadded, text.try_cast("int"))


def escape_line_breaks(text: Column) -> Column:
    """Escape line breaks so that files containing these values remain splittable."""
    escaped = text
    for character, escape_sequence in _ESCAPE_SEQUENCES.items():
        escaped = F.replace(escaped, F.lit(character), F.lit(escape_sequence))
    return escaped


def with_line_breaks(text: Column) -> Column:
    """Restore the line breaks escaped by `escape_line_breaks`."""
    unescaped = text
    for character, escape_sequence in reversed(_ESCAPE_SEQUENCES.items()):
        unescaped = F.replace(unescaped, F.lit(escape_sequence), F.lit(character))
    return F.when(text.contains(_ESCAPE), unescaped).otherwise(text)


def parse_header(line: Column) -> Column:
    """Parse a header line into lowercase column names, stripping any leading byte-order mark."""
    return split_fields(F.lower(F.regexp_replace(line, rf"\A{_BYTE_ORDER_MARK}", "")))


def header_status(names: Column) -> Column:
    """Compare `parse_header` output to the expected names: ok, reordered, different or missing."""
    expected = F.lit([name.lower() for name in HEADER_NAMES.values()])
    return (
        F.when(names == expected, "ok")
        .when(F.sort_array(names) == F.sort_array(expected), "reordered")
        .when(F.arrays_overlap(names, expected), "different")
        .otherwise("missing")
    )
