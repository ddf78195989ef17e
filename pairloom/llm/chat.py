"""Format conversations for training, with a loss mask aligned to tokens by their offsets."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pairloom.llm.tokens import read_model
from pairloom.workspace import ship_package

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: What could open a control string inside a text gets one more backslash, and loses it again.
OPENING, ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
TURN = re.compile(f"{re.escape(START)}(.*?){re.escape(MIDDLE)}(.*?){re.escape(END)}", re.DOTALL)


def escape(text: str) -> str:
    return OPENING.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


def render(turns: list[tuple[str, str]], trained_role: str) -> tuple[str, list[int]]:
    """The whole conversation, and where each text to train on begins and ends, in order."""
    parts, bounds, at = [], [], 0
    for role, text in turns:
        head, text = START + escape(role) + MIDDLE, escape(text)
        if role == trained_role and text:
            bounds += (at + len(head), at + len(head) + len(text))
        parts += (head, text, END)
        at += len(head) + len(text) + len(END)
    return "".join(parts), bounds


def parse(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that a formatted conversation was made of."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def chat_tokenizer(model: str) -> Tokenizer:
    """The tokenizer with the template's three control strings as tokens of their own."""
    tokenizer = Tokenizer.from_str(model)
    tokenizer.add_special_tokens([START, MIDDLE, END])
    return tokenizer


def token_mask(offsets: np.ndarray, bounds: list[int]) -> np.ndarray:
    """Which tokens, given their first and last characters, lie inside the sorted spans."""
    edges = np.asarray(bounds, np.int64)
    inside = np.searchsorted(edges, offsets[:, 0], side="right")
    return (inside % 2 == 1) & (offsets[:, 1] > offsets[:, 0])


def format_conversations(turns: DataFrame, tokenizer: str, trained_role: str = "assistant") -> DataFrame:
    """Render, encode and mask every conversation of ``turns`` (conv_id, turn, role, text).

    Returns one row per ``conv_id``: ``formatted`` (the template's text), ``input_ids``,
    ``loss_mask`` (true for the tokens of ``trained_role``'s texts) and ``loss_spans``
    (start and end characters of these tokens, joined where they touch). Control strings
    mark the ends of a text, so no token reaches across them.

    Turns are ordered by number, null first, equal ones by role and text. Null roles and
    texts are empty. Rows with a null ``conv_id`` are one conversation. Repeated rows are
    repeated turns. Other columns are ignored. A conversation is held in memory whole.
    """
    ship_package(turns.sparkSession)
    model = turns.sparkSession.sparkContext.broadcast(read_model(tokenizer))
    kind = pa.struct(
        {"formatted": pa.string(), "input_ids": pa.list_(pa.int32()), "loss_mask": pa.list_(pa.bool_()), "loss_spans": pa.list_(pa.list_(pa.int32()))}
    )

    def encoded(conversations: pa.Array) -> pa.Array:
        tokenizer, out = chat_tokenizer(model.value), []
        for rows in conversations:
            text, bounds = render([(r["role"], r["text"]) for r in rows.as_py()], trained_role)
            encoding = tokenizer.encode(text, add_special_tokens=False)
            offsets = np.array(encoding.offsets, np.int64).reshape(-1, 2)
            mask = token_mask(offsets, bounds)
            spans: list[list[int]] = []
            for start, stop in offsets[mask].tolist():
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(stop, spans[-1][1])
                else:
                    spans.append([start, stop])
            out.append({"formatted": text, "input_ids": encoding.ids, "loss_mask": mask.tolist(), "loss_spans": spans})
        return pa.array(out, kind)

    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    fields = "formatted: string, input_ids: array<int>, loss_mask: array<boolean>, loss_spans: array<array<int>>"
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))
    return whole.select("conv_id", F.arrow_udf(encoded, f"struct<{fields}>")("turns").alias("c")).select("conv_id", "c.*")


def digests(formatted: DataFrame) -> DataFrame:
    """What a reader of formatted conversations gets back, in numbers and SHA-256 digests.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn,
    ``loss_sha256`` the text under the loss mask, unescaped.
    """
    kind = pa.struct({"n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()})

    def read_back(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, marked in zip(texts.to_pylist(), spans.to_pylist()):
            turns = parse(text)
            loss = "".join(unescape(text[a:b]) for a, b in marked)
            out.append(
                {
                    "n_turns": len(turns),
                    "turns_sha256": hashlib.sha256("".join(f"{role}\n{said}\n" for role, said in turns).encode()).hexdigest(),
                    "loss_chars": len(loss),
                    "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(),
                    "formatted_chars": len(text),
                }
            )
        return pa.array(out, kind)

    fields = "n_turns: long, turns_sha256: string, loss_chars: long, loss_sha256: string, formatted_chars: long"
    return formatted.select("conv_id", F.arrow_udf(read_back, f"struct<{fields}>")("formatted", "loss_spans").alias("d")).select("conv_id", "d.*")
