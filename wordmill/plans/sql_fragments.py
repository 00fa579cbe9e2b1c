"""DuckDB SQL fragments that state the line and word rules independently of Spark.

Used by the SQL that describes what table-backed word counts must return.
DuckDB's one-argument ``rtrim`` also strips U+00A0, so the trim set is given
explicitly; its integer ``sum``/``count`` results are cast to BIGINT.
"""

# Lines of a text cell: drop one final terminator, cut at CRLF, CR or LF.
# Usage: LINES_OF.format(text="t.text", keys="t.doc_id") inside a FROM with t.
LINES_OF = (
    "unnest(regexp_split_to_array(regexp_replace({text}, '(\\r\\n|\\r|\\n)\\z', ''), "
    "'\\r\\n|\\r|\\n'))"
)

# Words of a line: trailing U+0020 removed, cut at U+0020; a non-empty line of
# spaces has none.  The filter goes in the WHERE of the query selecting words.
WORDS_OF = "unnest(string_split(rtrim({line}, ' '), ' '))"
HAS_WORDS = "({line} = '' OR rtrim({line}, ' ') <> '')"
