"""Token ids of many texts by way of their distinct pieces.

For tokenizers whose tokens never cross white space, a text's ids are those of
its white-space-separated pieces, one after another.  Pieces repeat, so a worker
process encodes each piece once and keeps the result for its later tasks.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_PIECES = 1_000_000  # about 200 MB
SLICE_BYTES = 4 << 20  # of text, encoded at once


class PieceEncoder:
    """Encodes texts one distinct piece at a time.

    ``encode_pieces`` gives the packed little-endian 32-bit ids of each piece of
    a list.  Results are kept in two halves: when the newer one is full, the
    older one is let go, and pieces that are still in use have moved on by then.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], Iterable[bytes]], max_pieces: int = MAX_PIECES):
        self.encode_pieces, self.half, self.newer, self.older = encode_pieces, max_pieces // 2, {}, {}

    def _ids(self, pieces: list[str]) -> list[bytes]:
        """The packed ids of distinct pieces."""
        newer, older = self.newer, self.older
        found = [newer.get(p) for p in pieces]
        for i, piece in enumerate(pieces):
            if found[i] is None and (ids := older.get(piece)) is not None:
                found[i] = newer[piece] = ids
        missing = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(missing, self.encode_pieces([pieces[i] for i in missing]) if missing else (), strict=True):
            found[i] = newer[pieces[i]] = ids
        if len(newer) > self.half:
            self.newer, self.older = {}, newer
        return found

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of every text; NULL has none."""
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        pieces = split.flatten().dictionary_encode()
        ids = id_lists(self._ids(pieces.dictionary.to_pylist())).take(pieces.indices)
        ends = ids.offsets.take(pc.subtract(split.offsets, split.offsets[0]))
        return pa.ListArray.from_arrays(ends, ids.values)


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_lists(packed: list[bytes]) -> pa.ListArray:
    """Packed ids as a list column."""
    ends = np.cumsum([0] + [len(ids) // 4 for ids in packed], dtype=np.int64).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), dtype=np.int32)))


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 200) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)
