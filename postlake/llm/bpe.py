"""Byte-pair encoding and decoding with a vocabulary file of the tokenizers library.

For vocabularies that spell bytes as printable characters, end words with a
suffix, let no token cross white space and have no decoder (tokens are joined
by spaces).  The library normalises text and splits it into words, so both
follow the file; the merges are done here.

A short word is encoded on a contiguous rank array: the parts of the word and
the rank of each neighbouring pair lie in two lists; the lowest rank is found by
a scan, its boundary deleted, and the two ranks next to it looked up anew.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

from postlake.llm.pieces import PieceEncoder, small_batches, tokenizer_path
from postlake.llm.words import slices

TOKENIZER = "word_bpe_49k.json"
SHORT_WORD = 256
NO_RANK = 1 << 60
MAX_PIECES = 200_000  # kept encoded, about 40 MB a worker process; few of the rarer ones come back
SLICE_BYTES = 2 << 20  # of text, encoded at once


def byte_characters() -> list[str]:
    """The printable character that spells each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in printable)
    spelled = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
    return [spelled[b] for b in range(256)]


class BytePairs:
    """A vocabulary with its merge ranks, ready to encode and decode."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        # Only the library's handling of text is used, so its own copy of the vocabulary is left out.
        library = Tokenizer.from_str(json.dumps(spec | {"model": {"type": "BPE", "vocab": {}, "merges": []}, "added_tokens": [],
                                                        "post_processor": None}))
        self.normalize, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        model = spec["model"]
        ids, end = model["vocab"], model["end_of_word_suffix"]
        self.pairs = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(model["merges"])}
        spelled = byte_characters()
        self.inner = {c: ids[c] for c in spelled}
        self.last = {c: ids[c + end] for c in spelled}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        tokens = {i: t for t, i in ids.items()} | {i: t for t, i in self.added.items()}
        self.tokens = pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.string())

    def encode_word(self, word: str) -> list[int]:
        """The ids of one word, given as the characters that spell its bytes."""
        parts = [self.inner[c] for c in word[:-1]] + [self.last[word[-1]]]
        return self._merge_short(parts) if len(parts) <= SHORT_WORD else self._merge_long(parts)

    def _merge_short(self, parts: list[int]) -> list[int]:
        pairs, none = self.pairs, (NO_RANK, 0)
        ranks = [pairs.get(pair, none) for pair in zip(parts, parts[1:])]
        while ranks:
            lowest = min(ranks)
            if lowest is none:
                break
            i = ranks.index(lowest)
            parts[i:i + 2] = [lowest[1]]
            del ranks[i]
            if i:
                ranks[i - 1] = pairs.get((parts[i - 1], parts[i]), none)
            if i < len(ranks):
                ranks[i] = pairs.get((parts[i], parts[i + 1]), none)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same merges from a heap, since scans of a long array would take quadratic time."""
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        heap = [(*self.pairs[pair], i, *pair) for i, pair in enumerate(zip(parts, parts[1:])) if pair in self.pairs]
        heapq.heapify(heap)
        while heap:
            _, merged, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j < 0 or parts[j] != b:
                continue  # one of the two was merged meanwhile
            parts[i], parts[j], after[i] = merged, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right >= 0 and (pair := (parts[left], parts[right])) in self.pairs:
                    heapq.heappush(heap, (*self.pairs[pair], left, *pair))
        return [p for p in parts if p >= 0]

    def encode(self, text: str) -> list[int]:
        """The ids of a text; the strings of added tokens become their ids."""
        out = []
        for piece in self.special.split(text) if self.special else [text]:
            if piece in self.added:
                out.append(self.added[piece])
            elif piece:
                for word, _ in self.split(self.normalize(piece)):
                    out += self.encode_word(word)
        return out

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of every row of ``ids``, special tokens included; NULL gives empty text."""
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()]).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), self.tokens.take(ids.flatten())), " ")


@lru_cache(maxsize=1)
def _vocabulary(definition: str) -> BytePairs:
    """The worker process's vocabulary, kept for its later tasks."""
    return BytePairs(definition)


@lru_cache(maxsize=1)
def _encoder(definition: str) -> PieceEncoder:
    """The worker process's encoder, kept for its later tasks."""
    vocabulary = _vocabulary(definition)
    return PieceEncoder(lambda pieces: [array("i", vocabulary.encode(p)).tobytes() for p in pieces], MAX_PIECES)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, ids) of every row: the token ids of its whole text, without added special tokens.

    NULL, empty and blank texts have no ids.  Repeated rows are each encoded, a
    NULL id stays NULL, and other columns are left out.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for at, texts in slices(rows.column(1), SLICE_BYTES):
                yield pa.record_batch([rows.column(0).slice(at, len(texts)), _encoder(definition.value).encode(texts)], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(tokens: DataFrame, tokenizer_file: str) -> DataFrame:
    """``tokens`` with the column ``ids`` replaced by ``text``, special tokens included; NULL ids give empty text."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = tokens.sparkSession.sparkContext.broadcast(file.read())
    others = [c for c in tokens.columns if c not in ("ids", "text")]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in small_batches(batches):
            texts = _vocabulary(definition.value).decode(rows.column(len(others)))
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], texts], names=[*others, "text"])

    kept = tokens.select(*others, "ids")
    return kept.mapInArrow(decode, StructType([*kept.schema.fields[:-1], StructField("text", StringType())]))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of each stored document's tokens, and a digest of the text they decode to."""
    path = tokenizer_path(TOKENIZER)
    tokens = encode_documents(spark.read.parquet(f"{root}/documents.parquet"), path)
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    digests = tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), "ids")
    return decode_documents(digests, path).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def tokenized(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """(doc_id, n_tokens, ids) of every row of ``docs``."""
    return encode_documents(docs, tokenizer_path(TOKENIZER)).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")
