"""Token ids of a corpus in ORC files that many readers can share.

Files hold documents in ascending doc_id order.  ORC packs the ids by
integer run-length encoding, keeps row indexes per stripe and a Bloom filter on
doc_id, so readers take stripes in parallel and skip those without the
documents they look for.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postlake.llm.pieces import SLICE_BYTES, PieceEncoder, tokenizer_path
from postlake.llm.words import slices
from postlake.session import work_dir

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
ORC_OPTIONS = {"orc.create.index": "true", "orc.row.index.stride": "10000", "orc.stripe.size": str(64 << 20),
               "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01"}

_ROWS = "doc_id long, part int, start_in_part long, n_tokens long, ids array<int>"
_BREAK = "\x01"


@lru_cache(maxsize=1)
def _encoder(definition: str) -> PieceEncoder:
    """The worker process's encoder, kept for its later tasks."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def ids_of(text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.int32)

    break_ids = ids_of(_BREAK)

    def encode_pieces(texts: list[str]) -> Iterator[bytes]:
        """Pieces go through the tokenizer in one text, with a control character between them to tell them apart."""
        joined = f" {_BREAK} ".join("" if _BREAK in t else t for t in texts)
        ids = ids_of(joined)
        cuts = np.flatnonzero(ids == break_ids[0])
        for text, start, end in zip(texts, [0, *(cuts + 1).tolist()], [*cuts.tolist(), len(ids)], strict=True):
            yield (ids_of(text) if _BREAK in text else ids[start:end]).tobytes()

    return PieceEncoder(encode_pieces)


def _with_end(ids: pa.ListArray, end_id: int) -> pa.ListArray:
    """Every list with ``end_id`` after its last element."""
    ends = ids.offsets.to_numpy()
    values = np.insert(ids.values.to_numpy(), ends[1:], np.int32(end_id))
    return pa.ListArray.from_arrays(pa.array(ends + np.arange(len(ends), dtype=np.int32)), pa.array(values))


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Write the token ids of every document, each followed by ``end_id``, to the new folder ``path``.

    Rows are (doc_id, part, start_in_part, n_tokens, ids).  ``part`` counts up
    with doc_id; a NULL id comes first.  Rows that repeat an id are ordered by
    text.  NULL and empty texts have the end id alone.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for rows in batches:
            for at, texts in slices(rows.column(1), SLICE_BYTES):
                ids = _with_end(_encoder(definition.value).encode(texts), end_id)
                ends = start + ids.offsets.to_numpy().astype(np.int64)
                yield pa.record_batch([rows.column(0).slice(at, len(ids)), pa.array(np.full(len(ids), part, dtype=np.int32)), pa.array(ends[:-1]),
                                       pa.array(np.diff(ends)), ids], names=["doc_id", "part", "start_in_part", "n_tokens", "ids"])
                start = int(ends[-1])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, _ROWS).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document, where ``start`` counts all ids before it."""
    rows = spark.read.schema(_ROWS).orc(path)
    # One row per part, so the running sum is short however many documents there are.
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    return (rows.join(F.broadcast(sizes.select("part", before.alias("before"))), "part")  # as many rows as parts
            .select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids"))


def ids_crc32(tokens: DataFrame) -> DataFrame:
    """``tokens`` (doc_id, start, n_tokens, ids) with the CRC-32 of the little-endian ids instead of the ids."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(3)
            raw, ends = ids.values.to_numpy(zero_copy_only=False).astype("<u4"), ids.offsets.to_pylist()
            crc = [zlib.crc32(raw[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.record_batch([*batch.columns[:3], pa.array(crc, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Where each stored document's tokens lie in newly written token files, with a checksum read back from them."""
    path = f"{work_dir(spark)}/tokens"
    write_token_files(spark.read.parquet(f"{root}/documents.parquet"), path, tokenizer_path(TOKENIZER))
    return ids_crc32(read_token_files(spark, path))
