"""Jobs over lines of plain-text files (``text_lines``: file_name, line_no, line).

Words come from the single-space split (see ``pairloom.functions.text``) unless a job says
otherwise. Everything runs as native expressions: split and explode pipeline with the scan,
and counts combine map-side before the word exchange, so the heavy-tailed word frequency
(the commonest word is several percent of all words) never lands on one task as raw rows.

``*_SQL`` constants state the result in SQL over tables registered under their names;
``WORDS_CTE`` is the shared prefix that defines ``words`` from ``text_lines``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairloom.functions.render import render
from pairloom.functions.text import code_point_length, is_blank_line, normalized_tokens, single_space_split
from pairloom.operators import actions, phrases, spelling, text
from pairloom.operators.approx import heavy_hitters
from pairloom.operators.custom import flat_map_with
from pairloom.operators.graph import stepping_session, textrank
from pairloom.sources.files import read_lines, read_table, write_lines, write_table
from pairloom.workspace import run_dir, ship_package

WORDS_CTE = """
WITH words AS (
  SELECT file_name, line_no, unnest(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                                         ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM text_lines)
"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or run_dir(spark, name)


LINES_TO_WORDS_SQL = WORDS_CTE + "SELECT file_name, line_no, word FROM words"


def lines_to_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word of every line: file_name, line_no, word."""
    return text.words(_lines(spark, data_dir), keep=["file_name", "line_no"])


COUNT_LINES_SQL = "SELECT count(*) AS n FROM text_lines"


def count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of lines, blank and repeated ones included."""
    return _lines(spark, data_dir).agg(F.count(F.lit(1)).alias("n"))


COUNT_WORDS_SQL = """
SELECT sum(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN 0
                ELSE len(string_split(rtrim(line, ' '), ' ')) END)::BIGINT AS n_words,
       count(*) AS n_lines
FROM text_lines
"""


def count_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total words and lines (array sizes are summed; no row per word is materialised)."""
    return _lines(spark, data_dir).agg(
        F.sum(F.size(single_space_split("line")).cast("long")).alias("n_words"), F.count(F.lit(1)).alias("n_lines")
    )


WORD_COUNT_SQL = WORDS_CTE + "SELECT word, count(*) AS n FROM words GROUP BY word"


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word over all lines."""
    return text.word_count(_lines(spark, data_dir))


def word_count_text_files(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Word count of the text files at ``path``, written as one ``word==n`` line per word.

    The classic pipeline: text source -> split -> (word, 1) -> reduce by word -> text sink.
    Returns the counts, stored once as a table from which the text is rendered.
    """
    out = _out(spark, out_dir, "word_count_file")
    counts = write_table(text.word_count(read_lines(spark, path)), f"{out}/table")
    write_lines(counts, render("%s==%s", "word", "n"), f"{out}/text")
    return counts


TOP_WORDS_SQL = WORDS_CTE + """
SELECT (row_number() OVER (ORDER BY count(*) DESC, word))::INT AS rank, word, count(*) AS n
FROM words GROUP BY word ORDER BY rank LIMIT 100
"""


def top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words (n descending, then word by code points), ranked.

    The limit is the feature here: Spark plans it as a per-partition top-k followed by a
    merge of at most k rows per partition, never a full sort.
    """
    counts = text.word_count(_lines(spark, data_dir))
    top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("word").asc())).cast("int")
    return top.select(rank.alias("rank"), "word", "n")


WORD_COUNT_PER_FILE_SQL = WORDS_CTE + "SELECT file_name, word, count(*) AS n FROM words GROUP BY 1, 2"


def word_count_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word within each file."""
    return text.word_count(_lines(spark, data_dir), by=["file_name"])


DISTINCT_WORDS_PER_FILE_SQL = WORDS_CTE + """
SELECT file_name, count(*) AS n_words, count(DISTINCT word) AS n_distinct FROM words GROUP BY 1
"""


def distinct_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word total and vocabulary size of each file."""
    per_word = text.word_count(_lines(spark, data_dir), by=["file_name"])
    return per_word.groupBy("file_name").agg(F.sum("n").alias("n_words"), F.count(F.lit(1)).alias("n_distinct"))


INVERTED_INDEX_SQL = WORDS_CTE + """
SELECT word, list(DISTINCT file_name ORDER BY file_name) AS files, count(DISTINCT file_name) AS n_files,
       count(*) AS n
FROM words WHERE word <> '' GROUP BY word
"""


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every non-empty word, the sorted distinct files containing it and its total
    occurrences. (word, file) pairs are counted first, so a common word ships one row
    per file, not one per occurrence."""
    tokens = text.words(_lines(spark, data_dir), keep=["file_name"]).where(F.col("word") != "")
    per_file = tokens.groupBy("word", "file_name").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("word").agg(
        F.sort_array(F.collect_list("file_name")).alias("files"),
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n").alias("n"),
    )


BIGRAM_COUNT_SQL = """
WITH t AS (SELECT CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, ' '), ' ') END AS w FROM text_lines),
     p AS (SELECT w[i] AS first, w[i + 1] AS second FROM t, range(1, len(w)) r(i))
SELECT first, second, count(*) AS n FROM p GROUP BY 1, 2
"""


def bigram_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each pair of adjacent words within a line."""
    pairs = text.adjacent_pairs(_lines(spark, data_dir))
    return pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("n"))


WORD_LENGTH_HISTOGRAM_SQL = WORDS_CTE + "SELECT length(word)::INT AS length, count(*) AS n FROM words GROUP BY 1"


def word_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word occurrences per word length in code points."""
    tokens = text.words(_lines(spark, data_dir))
    return tokens.groupBy(code_point_length("word").cast("int").alias("length")).agg(F.count(F.lit(1)).alias("n"))


LINE_LENGTH_STATS_SQL = """
SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE rtrim(line, ' ') = '') AS n_empty,
       max(length(line))::INT AS max_length, avg(length(line)) AS mean_length
FROM text_lines GROUP BY file_name
"""


def line_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, empty (or all-space) lines, longest and mean line length."""
    length = code_point_length("line")
    return _lines(spark, data_dir).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(is_blank_line("line"), F.lit(1))).alias("n_empty"),
        F.max(length).cast("int").alias("max_length"),
        F.avg(length).alias("mean_length"),
    )


def normalized_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts ignoring case, kind of white space and punctuation around words."""
    tokens = _lines(spark, data_dir).select(F.explode(normalized_tokens("line")).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely misspellings: each word for which a more frequent one is a single edit away.

    Case, kind of white space and punctuation around words don't matter. Returns the word, its
    number of occurrences, the most frequent such other word and that word's occurrences.
    """
    return spelling.suggestions(normalized_word_count(spark, data_dir))


REPEATED_LINES_SQL = """
SELECT line, count(*) AS n, count(DISTINCT file_name) AS n_files FROM text_lines GROUP BY line HAVING count(*) >= 2
"""


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line texts occurring at least twice, with occurrences and distinct files."""
    per_file = _lines(spark, data_dir).groupBy("line", "file_name").agg(F.count(F.lit(1)).alias("n"))
    agg = per_file.groupBy("line").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_files"))
    return agg.where(F.col("n") >= 2)


FILE_LOAD_CHECK_SQL = """
SELECT file_name, count(*) AS n_rows, count(DISTINCT line_no) AS n_distinct, max(line_no) AS max_line_no,
       count(*) > count(DISTINCT line_no) AS duplicated, max(line_no) > count(DISTINCT line_no) AS gaps
FROM text_lines GROUP BY file_name
"""


def file_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: rows, distinct line numbers, highest line number, and whether lines were
    loaded twice or line numbers are missing."""
    per_line = _lines(spark, data_dir).groupBy("file_name", "line_no").agg(F.count(F.lit(1)).alias("c"))
    agg = per_line.groupBy("file_name").agg(
        F.sum("c").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"), F.max("line_no").alias("max_line_no")
    )
    return agg.select(
        "file_name", "n_rows", "n_distinct", "max_line_no",
        (F.col("n_rows") > F.col("n_distinct")).alias("duplicated"),
        (F.col("max_line_no") > F.col("n_distinct")).alias("gaps"),
    )


SPLIT_EDGE_CASES_SQL = """
WITH t AS (SELECT file_name, line_no,
                  CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, ' '), ' ') END AS w
           FROM text_lines
           WHERE rtrim(line, ' ') = '' OR contains(line, '  ') OR starts_with(line, ' ') OR ends_with(line, ' '))
SELECT file_name, line_no, (i - 1)::INT AS position, w[i] AS word FROM t, range(1, len(w) + 1) r(i)
"""


def split_edge_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens with positions of lines that are empty, all spaces, or have doubled,
    leading or trailing spaces."""
    line = F.col("line")
    odd = is_blank_line(line) | line.contains("  ") | line.startswith(" ") | line.endswith(" ")
    return text.words(_lines(spark, data_dir).where(odd), keep=["file_name", "line_no"], position="position").select(
        "file_name", "line_no", F.col("position").cast("int"), "word"
    )


WORD_PAIRS_SQL = WORDS_CTE + "SELECT word AS key, 1 AS value FROM words"


def word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word occurrence as the pair (word, 1), ready for a reduce by key."""
    return text.words(_lines(spark, data_dir)).select(F.col("word").alias("key"), F.lit(1).alias("value"))


CACHED_LINE_COUNT_SQL = "SELECT count(*) AS first_count, count(*) AS second_count FROM text_lines"


def cached_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the lines, count them twice (the second count reads the cache), release."""
    with actions.cached(_lines(spark, data_dir)) as lines:
        first = actions.count_rows(lines)
        second = actions.count_rows(lines)
    return spark.createDataFrame([(first, second)], "first_count bigint, second_count bigint")


def java_split(line: str | None):
    """User generator: tokens of the single-space split, trailing empty tokens dropped."""
    if line is None:
        return
    trimmed = line.rstrip(" ")
    if trimmed == "" and line != "":
        return
    yield from trimmed.split(" ")


UDTF_SPLIT_WORDS_SQL = LINES_TO_WORDS_SQL


def udtf_split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single-space split done by a Python generator (UDTF), one row per token."""
    ship_package(spark)
    return flat_map_with(_lines(spark, data_dir), java_split, "line", "word", keep=["file_name", "line_no"])


def word_count_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write word counts as ``word==n`` lines, read the text back and split each line at
    its last ``==`` into (word, n)."""
    out = _out(spark, out_dir, "word_count_roundtrip")
    counts = text.word_count(_lines(spark, data_dir))
    write_lines(counts, render("%s==%s", "word", "n"), f"{out}/text")
    back = spark.read.option("lineSep", "\n").text(f"{out}/text")  # words may hold other line ends
    return back.select(
        F.regexp_extract("value", r"(?s)\A(.*)==([0-9]+)\z", 1).alias("word"),
        F.regexp_extract("value", r"(?s)\A(.*)==([0-9]+)\z", 2).cast("long").alias("n"),
    )


WORD_COUNT_ROUNDTRIP_SQL = WORD_COUNT_SQL


def approx_distinct_words(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of different words (relative standard error
    ``rsd``); sketches merge across partitions, no word list is shuffled."""
    tokens = text.words(_lines(spark, data_dir))
    return tokens.agg(F.approx_count_distinct("word", rsd).cast("double").alias("estimate"))


def approx_heavy_words(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Words making up at least ``share`` of all word occurrences, with estimated counts
    (mergeable frequent-items sketches; no full word count is shuffled)."""
    tokens = text.words(_lines(spark, data_dir))
    return heavy_hitters(tokens, "word", share)


SORTED_WORD_COUNT_SQL = f"""
SELECT n, word, n || '==' || word AS line FROM ({WORD_COUNT_SQL.strip().rstrip(';')}) ORDER BY n DESC, word
"""


def sorted_word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All words from most to least frequent, equal ones by code point, written as ``n==word`` lines."""
    out = _out(spark, out_dir, "sorted_word_count")
    counts = text.word_count(_lines(spark, data_dir)).select("n", "word", render("%s==%s", "n", "word").alias("line"))
    ordered = actions.stored(counts.orderBy(F.desc("n"), "word"))
    write_lines(ordered, "line", f"{out}/text")
    return ordered


def cached_word_count_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of the whole text and of each file, both taken from one cached split."""
    out = _out(spark, None, "cached_word_count_reuse")
    split = text.words(_lines(spark, data_dir), keep=["file_name"])
    with actions.cached(split) as tokens:
        by_word = tokens.groupBy(F.lit("word").alias("kind"), F.col("word").alias("name")).agg(F.count("*").alias("n"))
        by_file = tokens.groupBy(F.lit("file").alias("kind"), F.col("file_name").alias("name")).agg(F.count("*").alias("n"))
        return write_table(by_word.unionByName(by_file), f"{out}/table")


def textrank_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-walk (PageRank) centrality of words over the undirected graph of words that
    stand next to each other in lines; edge weights count co-occurrences."""
    pairs = text.adjacent_pairs(_lines(spark, data_dir), drop_empty=True).where(F.col("first") != F.col("second"))
    return textrank(pairs, "first", "second")


def read_text_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read every text file under ``path``: one row per line, blank lines kept."""
    return read_lines(spark, path)


FILE_KEYWORDS_SQL = """
WITH words AS (SELECT file_name, unnest(string_split(line, ' ')) AS word FROM text_lines),
counts AS (SELECT file_name, word, count(*) AS n FROM words WHERE word <> '' GROUP BY ALL),
weighted AS (
  SELECT file_name, word, n / sum(n) OVER (PARTITION BY file_name)
         * ln((SELECT count(DISTINCT file_name) FROM text_lines) / count(*) OVER (PARTITION BY word)) AS weight FROM counts),
marked AS (
  SELECT *, coalesce(lag(weight) OVER w - weight > 1e-12 * lag(weight) OVER w, true)::INT AS lower
  FROM weighted WINDOW w AS (PARTITION BY file_name ORDER BY weight DESC, word)),
tied AS (SELECT *, sum(lower) OVER (PARTITION BY file_name ORDER BY weight DESC, word) AS place FROM marked)
SELECT file_name, (row_number() OVER (PARTITION BY file_name ORDER BY place, word))::INT AS rank, word, weight
FROM tied QUALIFY rank <= 10
"""


#: Text whose words one task of :func:`file_keywords` sorts.
CHARACTERS_PER_TASK = 4_000_000


def file_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that set each file apart: frequent in it and found in few other files.

    A word's weight is its share of the file's words times the logarithm of all files over those
    that hold it. Words are parted at U+0020, without empty ones. Equal weights, up to a relative
    1e-12 of rounding, are ordered by word.

    Words are exchanged in as many parts as the text is long, so that a task sorts no more of
    them in a larger corpus. They are counted once and stored, since their counts are used by word,
    by file and by both.
    """
    size = _lines(spark, data_dir).agg(F.count_distinct("file_name").alias("files"), F.sum(F.length("line")).alias("characters")).first()
    files, parts = size["files"], max(1, math.ceil((size["characters"] or 0) / CHARACTERS_PER_TASK))
    path, session = run_dir(spark, "file_keywords"), stepping_session(spark, parts)
    lines = _lines(session, data_dir)
    counts = text.words(lines, keep=["file_name"]).where("word != ''").groupBy("file_name", "word").agg(F.count("*").alias("n"))
    counts = write_table(counts, f"{path}/counts")
    session.conf.set("spark.sql.files.minPartitionNum", str(parts))  # a task reads no more counts than one has written
    held = counts.groupBy("word").agg(F.count("*").alias("files")).hint("merge")
    sizes = counts.groupBy("file_name").agg(F.sum("n").alias("total"))
    # words of one count in a file and in as many files weigh the same, so the first k of them are enough
    alike = F.row_number().over(Window.partitionBy("file_name", "n", "files").orderBy("word"))
    few = counts.join(held, "word").withColumn("alike", alike).where(F.col("alike") <= k).join(sizes, "file_name")
    weighted = few.select("file_name", "word", (F.col("n") / F.col("total") * F.log(F.lit(files) / F.col("files"))).alias("weight"))
    falling = Window.partitionBy("file_name").orderBy(F.desc("weight"), "word")
    above = F.lag("weight").over(falling)
    lower = F.coalesce(above - F.col("weight") > 1e-12 * above, F.lit(True)).cast("int")
    tied = weighted.withColumn("lower", lower).withColumn("place", F.sum("lower").over(falling))
    rank = F.row_number().over(Window.partitionBy("file_name").orderBy("place", "word"))
    found = tied.withColumn("rank", rank).where(F.col("rank") <= k).select("file_name", "rank", "word", "weight")
    write_table(found, f"{path}/keywords")
    return spark.read.parquet(f"{path}/keywords")


#: Phrases looked up unless others are given.
PHRASES = ["on the next page.", "next page", "* *", "Copyright line", "caf\u00e9 \U0001f4da"]

PHRASE_LOOKUP_SQL = f"""
WITH phrases AS (SELECT unnest({PHRASES!r}) AS phrase),
lines AS (SELECT file_name, line_no, list_filter(string_split(line, ' '), lambda w: w <> '') AS words FROM text_lines),
starts AS (SELECT file_name, line_no, words, unnest(range(1, len(words) + 1)) AS word_no FROM lines)
SELECT DISTINCT phrase, file_name, line_no, word_no::INT AS word_no
FROM starts, phrases WHERE words[word_no:word_no + len(string_split(phrase, ' ')) - 1] = string_split(phrase, ' ')
"""


def phrase_lookup(spark: SparkSession, data_dir: str, wanted: list[str] | None = None, out_dir: str | None = None) -> DataFrame:
    """All places of the given phrases, from a stored index of the places of every word.

    The index is written to ``{out_dir}/index``; later phrases can be found in it with
    ``phrases.find``.
    """
    index = f"{_out(spark, out_dir, 'phrase_lookup')}/index"
    phrases.write_index(_lines(spark, data_dir), index)
    return phrases.find(spark, index, PHRASES if wanted is None else wanted)
