"""Column expressions for plain text: line splitting, headings, words and word reversal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line ends at "\r\n", a lone "\r" or "\n"; the separator is not part of the line.
LINE_BREAK = "\r\n|\r|\n"
# A chapter heading starts, at its first character, with Roman-numeral letters and a dot.
HEADING_PATTERN = r"^[IVX]+\."
# The closing marker of a book; a line starting with it is a heading too.
END_MARKER = "THE END"


def split_lines(body: Column) -> Column:
    """The lines of a text body; a separator at the very end starts no further line.

    Empty and NULL bodies have no lines (an empty array and NULL respectively).
    """
    parts = F.split(body, LINE_BREAK, -1)
    trailing = body.rlike(r"(\r\n|\r|\n)\z")
    n = F.size(parts) - F.when(trailing, 1).otherwise(0)
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.slice(parts, 1, n))


def is_heading(line: Column, pattern: str = HEADING_PATTERN, marker: str = END_MARKER) -> Column:
    """Case-sensitive, untrimmed: numeral letters and a dot at the start, or the end marker."""
    return line.rlike(pattern) | line.startswith(marker)


def is_blank(line: Column) -> Column:
    return line.rlike(r"^[ \t]*\z")


def split_words(line: Column) -> Column:
    """Words split at every single space, empty words kept: an empty line is one empty word."""
    return F.split(line, " ", -1)


def unicode_words(line: Column) -> Column:
    """Maximal runs of letters and combining marks of any script, in lower case."""
    return F.transform(F.regexp_extract_all(line, F.lit(r"[\p{L}\p{M}]+"), F.lit(0)), lambda w: F.lower(w))


def count_tokens(line: Column) -> Column:
    """Number of maximal runs of characters other than space and tab."""
    return F.regexp_count(line, F.lit(r"[^ \t]+"))


def reverse_words(line: Column, sep: str = "\n ") -> Column:
    """Every word reversed by code points, each followed by ``sep``, word order kept."""
    reversed_words = F.transform(split_words(line), lambda w: F.reverse(w))
    return F.concat(F.array_join(reversed_words, sep), F.lit(sep))


def trim_blanks(line: Column) -> Column:
    """The line without leading and trailing spaces and tabs."""
    return F.regexp_replace(line, r"^[ \t]+|[ \t]+\z", "")
