"""Conversations as token sequences with a loss mask.

A turn is <|turn|>role<|text|>text<|end|>. The three marks are reserved ids
beyond the vocabulary, spliced between segments that are encoded by
themselves, so nothing that a text says can turn into a mark. For readers that
work on the decoded string, control strings inside roles and texts are also
escaped, reversibly.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.llm.byte_bpe import ByteBPE, coder

#: Marks of the template, in the order of their ids, which follow the vocabulary's.
MARKS = ("<|turn|>", "<|text|>", "<|end|>")
#: Strings that this or other common chat templates give a meaning.
CONTROL = (*MARKS, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")

_OPEN = "|".join(f"{re.escape(c[0])}(?=\\\\*{re.escape(c[1:])})" for c in CONTROL)
_ESCAPED = "|".join(f"{re.escape(c[0])}\\\\(?=\\\\*{re.escape(c[1:])})" for c in CONTROL)


def escape(text: str) -> str:
    """Put a backslash after the first character of each control string, one more where there are some already."""
    return re.sub(_OPEN, lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return re.sub(_ESCAPED, lambda m: m[0][0], text)


def format_conversations(
    turns: DataFrame, ranks: bytes, learn: str = "assistant", conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: its id, token `ids` and `loss`, 1 for each token of a text whose role is `learn`.

    Turns follow their turn number, nulls first; turns with the same number
    follow role and text. Null roles and texts are empty. Each turn is encoded
    by itself, wherever its row lies, before the turns of a conversation come
    together. A table without rows gives none.
    """

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        bpe = coder(ranks)
        return pa.array([bpe.encode(escape(t.as_py() or "")) for t in texts], pa.list_(pa.int32()))

    @F.arrow_udf("struct<ids: array<int>, loss: array<tinyint>>")
    def assembled(conversations: pa.Array) -> pa.Array:
        turn, text, end = reserved(coder(ranks))
        ids, loss = [], []
        for conversation in conversations:
            roles, texts, learned = conversation.values.flatten()
            parts, edges, size = [], [], 0
            for role, said, counts in zip(roles, texts, learned.to_pylist()):
                role, said = role.values.to_numpy(), said.values.to_numpy()
                parts += [turn, role, text, said, end]
                start = size + len(role) + 2
                size = start + len(said) + 1
                if counts:
                    edges.append((start, size - 1))
            steps = np.zeros(size + 1, np.int8)
            for start, stop in edges:
                steps[start] += 1
                steps[stop] -= 1
            ids.append(np.concatenate(parts))
            loss.append(np.cumsum(steps[:-1], dtype=np.int8))
        return pa.StructArray.from_arrays([pa.array(ids, pa.list_(pa.int32())), pa.array(loss, pa.list_(pa.int8()))], ["ids", "loss"])

    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    rows = turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"),
        encoded(role).alias("role_ids"), encoded(text).alias("text_ids"),
    )
    said = F.struct("turn", "role", "text", "role_ids", "text_ids", (F.col("role") == learn).alias("learn"))
    grouped = rows.groupBy("conv").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    segments = F.transform("turns", lambda t: F.struct(t["role_ids"].alias("role"), t["text_ids"].alias("text"), t["learn"].alias("learn")))
    return grouped.select(F.col("conv").alias(conv_col), assembled(segments).alias("out")).select(conv_col, "out.*")


def reserved(bpe: ByteBPE) -> list[np.ndarray]:
    """The ids of the marks, each as an array of one."""
    first = max(bpe.tokens) + 1
    return [np.array([first + i], np.int32) for i in range(len(MARKS))]


def read_back(ids: Column, loss: Column, ranks: bytes) -> Column:
    """struct: the `turns` (role, text) that tokens hold, the `learned` texts under the mask, and the whole `formatted` string."""

    @F.arrow_udf("struct<turns: array<struct<role: string, text: string>>, learned: array<string>, formatted: string>")
    def read(all_ids: pa.Array, masks: pa.Array) -> pa.Array:
        bpe, out = coder(ranks), []
        turn, text, end = (int(mark[0]) for mark in reserved(bpe))
        said = lambda part: unescape(bpe.decode(part).decode())
        for row, mask in zip(all_ids, masks):
            row, mask = row.values.to_numpy(), mask.values.to_numpy()
            begins, middles, ends = (np.flatnonzero(row == mark).tolist() for mark in (turn, text, end))
            edges = np.flatnonzero(np.diff(mask, prepend=0, append=0)).reshape(-1, 2).tolist()
            turns = [{"role": said(row[b + 1 : m]), "text": said(row[m + 1 : e])} for b, m, e in zip(begins, middles, ends)]
            marked = [MARKS[0] + bpe.decode(row[b + 1 : m]).decode() + MARKS[1] + bpe.decode(row[m + 1 : e]).decode() + MARKS[2] for b, m, e in zip(begins, middles, ends)]
            out.append({"turns": turns, "learned": [said(row[i:j]) for i, j in edges], "formatted": "".join(marked)})
        kind = pa.struct([("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("learned", pa.list_(pa.string())), ("formatted", pa.string())])
        return pa.array(out, kind)

    return read(ids, loss)
