"""Text column expressions.

The word split used throughout is the classic single-space split of keyed-data tutorials
(Java's ``String.split(" ")``): every U+0020 separates two tokens, leading and inner empty
tokens are kept, trailing empty tokens are dropped, so an empty line yields one empty word
and a line made only of spaces yields none. Tabs, other Unicode spaces, punctuation and
letter case stay inside words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pairloom.operators._cols import as_col

# Characters with the Unicode White_Space property, as a Java regex class ((?U) makes \s
# follow Unicode rules).
_WHITE_SPACE_RUN = r"(?U)\s+"
# Leading or trailing characters outside the Unicode letter (L) and number (N) categories.
_EDGE_NON_ALNUM = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$"


def single_space_split(line: str | Column) -> Column:
    """Tokens of ``line`` split at each U+0020, trailing empty tokens dropped.

    ``rtrim`` removes only U+0020, which is exactly the set of trailing empty tokens; the
    one case ``split`` gets wrong after that is a non-empty line of only spaces.
    """
    s = as_col(line)
    trimmed = F.rtrim(s)
    return F.when((trimmed == F.lit("")) & (s != F.lit("")), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ", -1)
    )


def normalized_tokens(line: str | Column) -> Column:
    """Tokens split at runs of Unicode white space, lower-cased, edge punctuation stripped.

    Empty results are removed, so no token is empty or contains white space.
    """
    raw = F.split(as_col(line), _WHITE_SPACE_RUN, -1)
    cleaned = F.transform(raw, lambda t: F.regexp_replace(F.lower(t), _EDGE_NON_ALNUM, ""))
    return F.filter(cleaned, lambda t: t != F.lit(""))


def code_point_length(text: str | Column) -> Column:
    """Number of Unicode code points (an accented letter or an emoji counts once)."""
    return F.char_length(as_col(text))


def is_blank_line(line: str | Column) -> Column:
    """True for an empty line or one made only of U+0020 spaces."""
    return F.rtrim(as_col(line)) == F.lit("")
