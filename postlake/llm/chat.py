"""Conversations as training rows: token ids with a mask of the tokens to learn.

Roles and texts are encoded one by one, and the ids of the control tokens are put
between them, so no text can produce a control token.  In the written form of a
conversation the control strings that occur in texts are escaped: every ``<|``
gets a backslash between its characters, and one that already has backslashes
there gets one more.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.llm.pieces import small_batches

#: Ids that the vocabulary leaves free, and how they are written.
START, ROLE_END, END = 50_256, 50_257, 50_258
CONTROL = {START: "<|im_start|>", ROLE_END: "<|im_sep|>", END: "<|im_end|>"}
LEARNED_ROLE = "assistant"

#: The split pattern of the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_ROWS = "conv_id long, n_turns long, ids array<int>, learned array<boolean>, formatted string"


@lru_cache(maxsize=1)
def _vocabulary(ranks_file: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
    return tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def escape(text: str) -> str:
    """``text`` without the sequence ``<|`` that opens every control string."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _sent(turns: DataFrame, ranks_path: str):
    with open(ranks_path, "rb") as file:
        return turns.sparkSession.sparkContext.broadcast(file.read())


def format_conversations(turns: DataFrame, ranks_path: str, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """One row per conversation: conv_id, n_turns, ids, learned and formatted.

    ``turns`` has conv_id, turn, role and text; other columns are left out.
    ``learned`` marks the ids of the texts of ``learned_role``.  Turns follow
    their number; a NULL number comes first, and equal numbers are ordered by
    their ids.  NULL roles and texts count as empty, and turns without a
    conv_id form one conversation.

    Texts are encoded before they are grouped, so a long conversation is
    encoded by many tasks.  Its finished row has to fit into one of them.
    """
    sent = _sent(turns, ranks_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(sent.value)
        ids = lambda texts: pa.array([vocabulary.encode_ordinary(escape(t)) for t in texts.to_pylist()], pa.list_(pa.int32()))
        for rows in small_batches(batches):
            conv_id, turn, role, text = rows.columns
            yield pa.record_batch([conv_id, turn, pc.equal(role, learned_role), ids(role), ids(text)],
                                  names=["conv_id", "turn", "learned", "role_ids", "text_ids"])

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(sent.value)
        for rows in small_batches(batches):
            yield pa.RecordBatch.from_pylist([_assembled(vocabulary, row) for row in rows.to_pylist()], schema=_ARROW_ROWS)

    empty = F.lit("")
    encoded = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", empty).alias("role"),
                           F.coalesce("text", empty).alias("text")).mapInArrow(
        encode, "conv_id long, turn long, learned boolean, role_ids array<int>, text_ids array<int>")
    turn = F.struct("turn", "role_ids", "text_ids", "learned")
    return encoded.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).mapInArrow(assemble, _ROWS)


_ARROW_ROWS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("ids", pa.list_(pa.int32())),
                         ("learned", pa.list_(pa.bool_())), ("formatted", pa.string())])


def _assembled(vocabulary: tiktoken.Encoding, row: dict) -> dict:
    """Join encoded turns; the mask is the running sum of a step up before and down after each learned text."""
    ids, written, borders = [], [], []
    for turn in row["turns"]:
        ids += [START, *turn["role_ids"], ROLE_END]
        if turn["learned"]:
            borders += [(len(ids), 1), (len(ids) + len(turn["text_ids"]), -1)]
        ids += [*turn["text_ids"], END]
        written += [CONTROL[START], vocabulary.decode(turn["role_ids"]), CONTROL[ROLE_END], vocabulary.decode(turn["text_ids"]), CONTROL[END]]
    steps = np.zeros(len(ids) + 1, dtype=np.int64)
    for place, step in borders:
        steps[place] += step
    return {"conv_id": row["conv_id"], "n_turns": len(row["turns"]), "ids": ids,
            "learned": (np.cumsum(steps)[:-1] > 0).tolist(), "formatted": "".join(written)}


def read_conversations(formatted: DataFrame, ranks_path: str) -> DataFrame:
    """``formatted`` with ``turns`` (role, text) and ``learned_texts`` read back from ids and mask alone."""
    sent = _sent(formatted, ranks_path)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(sent.value)
        text = lambda ids: unescape(vocabulary.decode(ids.tolist()))
        for rows in small_batches(batches):
            turns, learned = [], []
            for ids, mask in zip(rows.column("ids"), rows.column("learned")):
                ids, mask = np.array(ids.as_py(), dtype=np.int64), np.array(mask.as_py(), dtype=bool)
                starts, middles, ends = (np.flatnonzero(ids == i) for i in (START, ROLE_END, END))
                turns.append([{"role": text(ids[a + 1:b]), "text": text(ids[b + 1:c])} for a, b, c in zip(starts, middles, ends)])
                edges = np.flatnonzero(np.diff(np.concatenate(([False], mask, [False])).astype(np.int8)))
                learned.append([text(ids[a:b]) for a, b in zip(edges[::2], edges[1::2])])
            yield pa.record_batch([rows.column("conv_id"), rows.column("n_turns"), rows.column("formatted"),
                                   pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                                   pa.array(learned, pa.list_(pa.string()))],
                                  names=["conv_id", "n_turns", "formatted", "turns", "learned_texts"])

    return formatted.mapInArrow(read, "conv_id long, n_turns long, formatted string, "
                                      "turns array<struct<role: string, text: string>>, learned_texts array<string>")


def conversation_digests(turns: DataFrame, ranks_path: str) -> DataFrame:
    """Sizes and digests of every formatted conversation, read back from its token ids."""
    digest = lambda text: F.sha2(text, 256)
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    learned: Column = F.array_join("learned_texts", "")
    return read_conversations(format_conversations(turns, ranks_path), ranks_path).select(
        "conv_id", "n_turns", digest(F.array_join(F.transform("turns", line), "")).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), digest(learned).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
