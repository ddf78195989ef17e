"""Text operators: words of lines, word counts and adjacent word pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.functions.text import single_space_split
from pairloom.operators.rows import flat_map


def words(
    lines: DataFrame,
    line: str = "line",
    *,
    keep: Sequence[str] = (),
    word: str = "word",
    position: str | None = None,
) -> DataFrame:
    """One row per token of the single-space split of each line (repeated rows repeat)."""
    return flat_map(lines, single_space_split(line), word, keep=keep, position=position)


def word_count(lines: DataFrame, line: str = "line", *, by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each word (optionally within groups ``by``): columns ``*by, word, n``.

    Plans as scan -> split/explode -> partial count -> exchange on the word -> final count;
    the commonest word is combined map-side, so it does not skew the shuffle.
    """
    tokens = words(lines, line, keep=by)
    return tokens.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def adjacent_pairs(
    lines: DataFrame,
    line: str = "line",
    *,
    drop_empty: bool = False,
    keep: Sequence[str] = (),
    first: str = "first",
    second: str = "second",
) -> DataFrame:
    """Every two consecutive tokens of one line as (first, second); pairs never cross lines."""
    tokens = single_space_split(line)
    if drop_empty:
        tokens = F.filter(tokens, lambda t: t != F.lit(""))
    tok = F.col("__tokens")
    pairs = F.transform(
        F.slice(tok, 1, F.greatest(F.size(tok) - 1, F.lit(0))),
        lambda x, i: F.struct(x.alias("a"), F.element_at(tok, i + 2).alias("b")),
    )
    return (
        lines.select(*keep, tokens.alias("__tokens"))
        .select(*keep, F.explode(pairs).alias("__p"))
        .select(*keep, F.col("__p.a").alias(first), F.col("__p.b").alias(second))
    )
