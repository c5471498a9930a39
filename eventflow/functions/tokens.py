"""Whitespace tokenizer with the splitting rules of Java's ``String.split``.

Separators are runs of space, tab, line feed, vertical tab, form feed and
carriage return only; a no-break space is part of a token.  A line made
only of separators has no token.  Otherwise trailing empty pieces are
dropped and a leading empty piece is kept as the token ``''``; an empty
line is the single token ``''``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The separator characters: space, tab, LF, VT, FF, CR (Java regex syntax).
SEPARATOR_CLASS = "[ \\t\\n\\x0B\\f\\r]"
SEPARATORS = SEPARATOR_CLASS + "+"


def tokenize(line: Column) -> Column:
    """``array<string>`` of the tokens of ``line`` (null for a null line)."""
    only_separators = line.rlike("\\A" + SEPARATORS + "\\z")
    trimmed = F.regexp_replace(line, SEPARATORS + "\\z", "")
    return F.when(only_separators, F.array().cast("array<string>")).otherwise(F.split(trimmed, SEPARATORS))
