"""Packing: token ids against the tokenizer itself, windows against their limits."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starward.llm.packing import GapTree, Packer, WordEncoder, best_fit_decreasing, pack_documents

tokenizers = pytest.importorskip("tokenizers")


@pytest.fixture(scope="module")
def file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encoder(file):
    return WordEncoder(file, remember=50)


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(st.one_of(st.text(alphabet="ab C.,!'s1\n\t  é#中", max_size=40), st.text(max_size=20)), min_size=1, max_size=5))
def test_cut_texts_have_the_same_ids(encoder, texts):
    texts = [t.encode("utf-8", "replace").decode() for t in texts]
    expected = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == expected


def test_a_special_string_inside_a_text(encoder):
    text = "one <|endoftext|> two.\n\nthree"
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_gap_tree_finds_the_tightest_window():
    rng, tree, gaps = random.Random(1), GapTree(100), []
    for window in range(300):
        gap = rng.randint(1, 100)
        tree.put(window, gap)
        gaps.append(gap)
    for _ in range(400):
        need = rng.randint(1, 100)
        fits = [g for g in gaps if g >= need]
        found = tree.take(need)
        if not fits:
            assert found is None
        else:
            assert found[1] == min(fits)
            gaps.remove(found[1])


def test_best_fit_decreasing_fills_windows():
    lengths = [60, 50, 50, 40, 30, 30, 20, 20]
    windows = best_fit_decreasing(lengths, 100)
    assert sorted(i for w in windows for i in w) == list(range(len(lengths)))
    assert [sum(lengths[i] for i in w) for w in windows] == [100, 100, 100]


def test_pieces_that_do_not_pair_up_leave_no_padding():
    packer, ids = Packer(2048, 100_000), np.arange(1100, dtype="<u4").tobytes()
    windows = [w for doc in range(1000) for w in packer.add(doc, ids)] + list(packer.pack(last=True))
    full = [w for w in windows if sum(len(p[2]) for p in w) == 4 * 2048]
    assert len(full) * 2048 > 0.9 * 1000 * 1100
    parts = sorted((doc, start, piece) for w in windows for doc, start, piece, _ in w)
    assert b"".join(piece for _, _, piece in parts) == ids * 1000


def test_pieces_rebuild_every_document(spark, file):
    long_text = " ".join(f"word{i}" for i in range(3000))
    rows = [(1, "a b c", "x"), (2, None, "x"), (3, "", None), (4, long_text, "y"), (4, "again", "y"), (5, "a b c", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, sequence_id string")
    pieces = [r.asDict() for r in pack_documents(df, file, window=256, with_ids=True, block_tokens=500).collect()]
    own = tokenizers.Tokenizer.from_file(file)
    expected = sorted((i, tuple(own.encode(t or "", add_special_tokens=False).ids) + (1,)) for i, t, _ in rows)
    by_doc: dict = {}
    for p in pieces:
        assert p["length"] * 4 == len(p["ids"]) and zlib.crc32(p["ids"]) == p["ids_crc32"]
        by_doc.setdefault((p["doc_id"], p["doc_tokens"]), []).append((p["start"], tuple(np.frombuffer(p["ids"], "<u4").tolist())))
    rebuilt = sorted((doc, sum((ids for _, ids in sorted(parts)), ())) for (doc, _), parts in by_doc.items())
    assert rebuilt == expected
    windows: dict = {}
    for p in pieces:
        windows.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for parts in windows.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    assert pack_documents(df.limit(0), file).count() == 0
