"""Column expressions that turn stored bytes and text cells into lines and words.

Everything here is a plain ``pyspark.sql.Column`` built from JVM functions, so it
stays inside whole-stage code generation.

Line rules (the rules of a Hadoop/Spark text reader, applied to a cell):
LF, CR and CRLF each end a line, a blank line is a line, an unterminated last
line counts and a final terminator adds no line.  An empty cell has no lines.

Word rules (Java's ``String.split(" ")``): only U+0020 separates, trailing
empty tokens are dropped and all other empty tokens are kept, so an empty line
yields one empty word and a non-empty line of spaces yields none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line ends at CRLF, CR or LF; CRLF is tried first so it counts once.
LINE_BREAK = r"\r\n|\r|\n"
# Exactly one terminator at the very end of the text (\z, not $, which would
# also match before a final terminator).
FINAL_BREAK = r"(\r\n|\r|\n)\z"
# The UTF-8 encoding of U+FEFF, dropped when it starts a file.
UTF8_BOM = bytearray(b"\xef\xbb\xbf")


def _empty_strings() -> Column:
    return F.array().cast("array<string>")


def strip_bom(content: Column) -> Column:
    """Drop one leading UTF-8 byte-order mark from a BINARY column."""
    has_bom = F.substring(content, 1, 3) == F.lit(UTF8_BOM)
    rest = content.substr(F.lit(4), F.octet_length(content))
    return F.when(has_bom, rest).otherwise(content)


def decode_utf8(content: Column) -> Column:
    """BINARY file bytes to a valid UTF-8 STRING.

    A leading byte-order mark is dropped and every maximal invalid byte
    sequence becomes U+FFFD, so text that was stored as latin-1 or carries
    stray bytes still decodes.  Equal decoded text compares equal, whatever
    invalid bytes it came from.
    """
    return F.make_valid_utf8(strip_bom(content).cast("string"))


def split_lines(text: Column) -> Column:
    """ARRAY<STRING> of the lines of a text cell (empty array for NULL or '')."""
    body = F.regexp_replace(text, FINAL_BREAK, "")
    return (
        F.when(text.isNull() | (text == ""), _empty_strings())
        .otherwise(F.split(body, LINE_BREAK))
    )


def split_words(line: Column) -> Column:
    """ARRAY<STRING> of the words of one line, as Java's ``split(" ")`` gives them.

    Trailing spaces are removed first (Java drops trailing empty tokens); a
    non-empty line made only of spaces has no words; an empty line has one
    empty word.  ``rtrim`` without a trim set removes U+0020 only, so tabs and
    U+00A0 stay inside words.
    """
    trimmed = F.rtrim(line)
    return (
        F.when(line.isNull(), _empty_strings())
        .when((line != "") & (trimmed == ""), _empty_strings())
        .otherwise(F.split(trimmed, " "))
    )
