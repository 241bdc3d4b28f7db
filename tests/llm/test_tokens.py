"""Tokens, token files and decoded texts against the tokenizers library."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from postlake.llm import bpe, pieces, token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [None, "", " \t\n", "The thing's there, we'LL see", "<|endoftext|>x <|startoftext|>", "\x01 a\x01b \x01\x01", "ΑΣ σς İı ǅ ß",
       "á é̂ Å", "a b\u0085c\x1cd\x0be", "١٢٣ ½ 4⁴", "안녕 𝄞𝒜 漢字", "x" * 3000 + "!?" * 2000, "word " * 30000 + "end"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def random_text(rnd):
    ranges = [(32, 127), (32, 127), (0xA0, 0x600), (0x600, 0xD7FF), (0xE000, 0x1FFFF), (0x300, 0x310)]
    return "".join(chr(rnd.randrange(*rnd.choice(ranges))) for _ in range(rnd.randrange(40)))


def test_ids_and_decoded_texts(docs_of, library):
    rnd = random.Random(6)
    texts = ODD + [random_text(rnd) for _ in range(400)]
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    tokens = bpe.encode_documents(docs_of(*texts), PATH)
    assert [r.ids for r in tokens.orderBy("doc_id").collect()] == expected
    decoded = bpe.decode_documents(tokens.selectExpr("*", "'x' AS note"), PATH).orderBy("doc_id").collect()
    assert [r.text for r in decoded] == [library.decode(ids, skip_special_tokens=False) for ids in expected]
    assert {r.note for r in decoded} == {"x"}


def test_short_and_long_words_merge_alike(monkeypatch):
    with open(PATH, encoding="utf-8") as file:
        vocabulary = bpe.BytePairs(file.read())
    rnd = random.Random(7)
    words = ["".join(rnd.choice("thenaior") for _ in range(rnd.randint(1, 60))) for _ in range(500)]
    short = [vocabulary.encode_word(w) for w in words]
    monkeypatch.setattr(bpe, "SHORT_WORD", 0)
    assert [vocabulary.encode_word(w) for w in words] == short


def test_full_store_keeps_pieces_in_use():
    asked = []
    encoder = pieces.PieceEncoder(lambda new: asked.extend(new) or [p[:4].encode() for p in new], max_pieces=4)
    texts = [f"same {word * 4} {word * 4}" for word in "abcdefgh"] + [None, "  same\n"]
    for text in texts:
        found = encoder.encode(pa.array(["drop", text], pa.string())[1:])
        assert np.array(found[0].as_py(), dtype=np.int32).tobytes() == b"".join((text or "").encode().split())
    assert asked.count("same") == 1 and len(encoder.newer) + len(encoder.older) <= 6


def test_worker_lets_rare_pieces_go():
    with open(PATH, encoding="utf-8") as file:
        encoder = bpe._encoder(file.read())
    for start in range(0, 400_000, 50_000):
        encoder.encode(pa.array([" ".join(f"{i:x}" for i in range(start, start + 50_000))]))
    assert len(encoder.newer) + len(encoder.older) <= 300_000


def test_files_read_back_in_order(spark, docs_of, library, tmp_path):
    rows = [(len(ODD) - i, t) for i, t in enumerate(ODD)] + [(None, "no id"), (3, "again")]
    token_files.write_token_files(docs_of(*rows), f"{tmp_path}/tokens", PATH)
    found = token_files.read_token_files(spark, f"{tmp_path}/tokens").orderBy("start").collect()
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    expected = [library.encode(t or "", add_special_tokens=False).ids + [1] for _, t in ordered]
    assert [(r.doc_id, r.ids) for r in found] == [(i, ids) for (i, _), ids in zip(ordered, expected)]
    assert [r.start for r in found] == np.cumsum([0] + [len(ids) for ids in expected])[:-1].tolist()
    sums = token_files.ids_crc32(token_files.read_token_files(spark, f"{tmp_path}/tokens")).orderBy("start").collect()
    assert [r.ids_crc32 for r in sums] == [zlib.crc32(np.array(ids, dtype="<u4").tobytes()) for ids in expected]


def test_empty_tables(spark, docs_of, tmp_path):
    none = docs_of("a").limit(0)
    assert bpe.decode_documents(bpe.encode_documents(none, PATH), PATH).count() == 0
    token_files.write_token_files(none, f"{tmp_path}/tokens", PATH)
    assert token_files.ids_crc32(token_files.read_token_files(spark, f"{tmp_path}/tokens")).count() == 0
