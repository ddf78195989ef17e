"""Token counts that follow edits without encoding whole documents again."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.llm.tokens import WordEncoder, read_model
from pairloom.workspace import ship_package

#: Characters of a leaf, at least, where the text allows a cut.
LEAF_CHARS = 512
CUT = re.compile(r"(?<=\S)(?= \S)")


def leaves(text: str) -> list[str]:
    """Cut a text between pre-tokens into pieces of at least ``LEAF_CHARS`` characters, but the last."""
    out, start = [], 0
    while cut := CUT.search(text, start + LEAF_CHARS):
        out.append(text[start : cut.start()])
        start = cut.start()
    return [*out, text[start:]]


def build_tree(text: str, encoder: WordEncoder) -> tuple[list[int], list[int]]:
    """Segment trees of characters and tokens: node i sums nodes 2i and 2i + 1, and 1 is the root."""
    pieces = leaves(text)
    size = 1 << (len(pieces) - 1).bit_length()
    chars, tokens = [0] * (2 * size), [0] * (2 * size)
    for i, piece in enumerate(pieces):
        chars[size + i], tokens[size + i] = len(piece), len(encoder.ids(piece)) // 4
    for i in range(size - 1, 0, -1):
        chars[i], tokens[i] = chars[2 * i] + chars[2 * i + 1], tokens[2 * i] + tokens[2 * i + 1]
    return chars, tokens


def find_leaf(chars: list[int], at: int) -> tuple[int, int]:
    """The leaf that holds a character, and where the leaf begins; the last leaf for the text's end."""
    node, start = 1, 0
    while node < len(chars) // 2:
        node *= 2
        if at >= start + chars[node] and chars[node + 1]:
            start += chars[node]
            node += 1
    return node, start


def edit(text: str, chars: list[int], tokens: list[int], start: int, stop: int, new: str, encoder: WordEncoder) -> tuple[str, int]:
    """Replace ``text[start:stop]``, update both trees in place, and return the text and the characters encoded.

    The leaves that the edit touches are encoded again as one. They take in a neighbour
    wherever the edit has changed the characters that made the border between them a cut.
    """
    first, begin = find_leaf(chars, start)
    last, end = find_leaf(chars, max(start, stop - 1))
    end += chars[last]
    size = len(chars) // 2
    edited = text[:start] + new + text[stop:]
    grown = len(edited) - len(text)
    while begin > 0 and not CUT.match(edited, begin):
        first -= 1
        begin -= chars[first]
    while end < len(text) and not CUT.match(edited, end + grown):
        last += 1
        end += chars[last]
    piece = edited[begin : end + grown]
    for leaf in range(first, last + 1):
        chars[leaf], tokens[leaf] = (len(piece), len(encoder.ids(piece)) // 4) if leaf == first else (0, 0)
    low, high = first // 2, last // 2
    while low:
        for node in range(low, high + 1):
            chars[node], tokens[node] = chars[2 * node] + chars[2 * node + 1], tokens[2 * node] + tokens[2 * node + 1]
        low, high = low // 2, high // 2
    return edited, len(piece)


TREE = "text: string, chars: array<int>, tokens: array<int>"


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents with their trees: ``id_col``, ``text``, ``chars``, ``tokens`` (``tokens[1]`` is the count).

    Whole texts are encoded; null is empty. Repeated rows stay repeated. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(read_model(tokenizer))

    def build(texts: pa.Array) -> pa.Array:
        encoder, out = WordEncoder.of(model.value), []
        for text in texts:
            out.append(dict(zip(("chars", "tokens"), build_tree(text.as_py(), encoder))))
        return pa.array(out, pa.struct({"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())}))

    rows = docs.select(F.col(id_col), F.coalesce(text_col, F.lit("")).alias("text"))
    return rows.select(id_col, "text", F.arrow_udf(build, "struct<chars: array<int>, tokens: array<int>>")("text").alias("tree")).select(id_col, "text", "tree.*")


def apply_edits(counted: DataFrame, tokenizer: str, edits_col: str = "edits") -> DataFrame:
    """Apply each row's edits and bring its trees up to date.

    ``edits_col`` is an array of ``start``, ``stop`` (characters of the stored text) and
    ``new``, in order and without overlap; null or empty leaves a row as it is. All other
    columns are kept, ``text``, ``chars`` and ``tokens`` are brought up to date, and
    ``encoded_chars`` tells how many characters were encoded for it. Write the result to
    count on from there after the next edits.
    """
    ship_package(counted.sparkSession)
    model = counted.sparkSession.sparkContext.broadcast(read_model(tokenizer))
    kind = pa.struct({"text": pa.string(), "chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32()), "encoded_chars": pa.int64()})

    def update(texts: pa.Array, chars: pa.Array, tokens: pa.Array, edits: pa.Array) -> pa.Array:
        encoder, out = WordEncoder.of(model.value), []
        for row in zip(texts, chars, tokens, edits):
            text, tree, sums, changes = (x.as_py() for x in row)
            encoded = 0
            for change in reversed(changes or []):  # from the end, so that earlier places stay
                text, n = edit(text, tree, sums, change["start"], change["stop"], change["new"], encoder)
                encoded += n
            out.append({"text": text, "chars": tree, "tokens": sums, "encoded_chars": encoded})
        return pa.array(out, kind)

    new = F.arrow_udf(update, f"struct<{TREE}, encoded_chars: long>")("text", "chars", "tokens", F.col(edits_col))
    kept = F.struct(*(c for c in counted.columns if c not in ("text", "chars", "tokens", "encoded_chars", edits_col)))
    return counted.select(kept.alias("kept"), new.alias("new")).select("kept.*", "new.*")
