"""Conversations as training text, with a loss mask on the assistant's words.

A conversation is rendered as a whole and encoded once, with character offsets.
The tokens of each assistant text follow by binary search of its span in the
sorted token spans.  The template's markers are single tokens, so no token
crosses the edge of a text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
_TURNS = re.compile(rf"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without "<|": each "<", tildes and "|" in a row gain a tilde."""
    return re.sub(r"<(~*)\|", r"<~\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<~(~*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the span of each turn's text in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at = spans[-1][1] + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs that ``render`` was given."""
    return [(unescape(role), unescape(text)) for role, text in _TURNS.findall(formatted)]


def chat_tokenizer(path: str):
    """A byte-level tokenizer that also has the template's markers as tokens."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallelism
    from tokenizers import Tokenizer
    from tokenizers.processors import ByteLevel

    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens([TURN, TEXT, END])
    tokenizer.post_processor = ByteLevel(trim_offsets=False)  # offsets keep leading spaces
    return tokenizer


def loss_mask(offsets: list[tuple[int, int]], spans: list[tuple[int, int]]) -> np.ndarray:
    """True for the tokens that lie inside one of the sorted ``spans``."""
    starts, ends = np.array(offsets, dtype=np.int64).reshape(-1, 2).T
    mask = np.zeros(len(starts), dtype=bool)
    for start, end in spans:
        if start < end:
            mask[np.searchsorted(starts, start):np.searchsorted(ends, end, "right")] = True
    return mask


def _formatted(batches: Iterator[pa.RecordBatch], path: str, learned_role: str) -> Iterator[pa.RecordBatch]:
    tokenizer = chat_tokenizer(path)
    for batch in batches:
        texts, ids, masks = [], [], []
        for turns in batch.column(1).to_pylist():
            turns = [(t["role"] or "", t["text"] or "") for t in turns]
            text, spans = render(turns)
            coded = tokenizer.encode(text, add_special_tokens=False)
            texts.append(text)
            ids.append(coded.ids)
            masks.append(loss_mask(coded.offsets, [s for s, (role, _) in zip(spans, turns) if role == learned_role]))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(texts, pa.string()), pa.array(ids, pa.list_(pa.int32())),
             pa.array(masks, pa.list_(pa.bool_()))], ["conv_id", "formatted", "input_ids", "loss_mask"])


def format_conversations(conversations: DataFrame, tokenizer_file: str, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, input_ids, loss_mask.

    ``conversations`` has conv_id, turn, role and text.  Turns are ordered by
    number, equal numbers by role and text, rows without a number first; repeated rows stay.  Null roles and
    texts count as empty, and an empty text has no tokens.  Nothing tells which rows
    without a conv_id belong together, so each is a conversation of its own."""
    ident, turn = F.col("conv_id").cast("bigint").alias("conv_id"), F.struct("turn", "role", "text")
    turns = conversations.where(F.col("conv_id").isNotNull()).groupBy(ident).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")).unionByName(
        conversations.where(F.col("conv_id").isNull()).select(ident, F.array(turn).alias("turns")))
    return turns.mapInArrow(lambda batches: _formatted(batches, tokenizer_file, learned_role),
                            "conv_id bigint, formatted string, input_ids array<int>, loss_mask array<boolean>")


def masked_texts(tokenizer, ids: np.ndarray, mask: np.ndarray) -> list[str]:
    """The texts that each unbroken run of masked tokens stands for."""
    edges = np.flatnonzero(np.diff(mask.astype(np.int8), prepend=0, append=0))
    return [unescape(tokenizer.decode(ids[a:b].tolist(), skip_special_tokens=False))
            for a, b in zip(edges[::2], edges[1::2])]


def _digests(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    tokenizer = chat_tokenizer(path)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            turns = read_turns(row["formatted"])
            learned = "".join(masked_texts(tokenizer, np.array(row["input_ids"]), np.array(row["loss_mask"])))
            rows.append((row["conv_id"], len(turns), sha("".join(f"{role}\n{text}\n" for role, text in turns)),
                         len(learned), sha(learned), len(row["formatted"])))
        columns = zip(*rows) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)


def conversation_digests(conversations: DataFrame, tokenizer_file: str) -> DataFrame:
    """Formats every conversation and reads back what the output holds: its
    turns from the formatted text, the learned text from the masked tokens."""
    return format_conversations(conversations, tokenizer_file).mapInArrow(
        lambda batches: _digests(batches, tokenizer_file),
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
        "formatted_chars bigint")
