"""Encoding, packing and the token file, each against the tokenizer itself or an exact round trip."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from opslens.llm import packing, tokenfile
from opslens.llm.tokens import Encoder, default_path, tokenizer_json
from opslens.sources.tables import scratch_path

PIECES = [" ", " ", "  ", "\n", "\n\n", "\t", "a", "the", "Über", "É", "'s", "'", "don't", "12", "3", ".", "..", "!?", "<|endoftext|>", "\x1c",
          "日本", "é", "é", "İ", "Σ", "ΑΣ", "K", "ǅ", "👍🏽", "_", "\r\n", "\x85", "ŉ", "ª"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(name, spark, tiny):
    encoder = Encoder(tokenizer_json(default_path(name)))
    made_up = random.Random(3)
    texts = ["".join(made_up.choices(PIECES, k=made_up.randint(1, 12))) for _ in range(5000)]
    texts += [r["text"] for r in spark.read.parquet(f"{tiny}/documents.parquet").select("text").collect()]
    assert [t for t in texts if encoder.encode(t) != encoder.whole(t)] == []


def test_packed_ids_round_trip():
    rng = np.random.default_rng(0)
    mixed = np.where(rng.random(5000) < 0.05, rng.integers(0, 2**32, 5000), rng.integers(0, 100, 5000))
    for ids in ([], [2**32 - 1, 0, 5], np.full(300, 7), rng.integers(0, 2**32, 128 * 3), mixed):
        ids = np.asarray(ids, np.uint32)
        assert np.array_equal(tokenfile.unpack_ids(tokenfile.pack_ids(ids)), ids)
    few = rng.integers(1000, 1016, 12_800).astype(np.uint32)
    few[::128] = 4_000_000_000  # one large ID in each block must not widen it
    assert len(tokenfile.pack_ids(few)) < 12_800


def test_token_file_holds_all_documents_in_order(spark, odd_documents, no_documents, monkeypatch):
    settings = tokenizer_json(default_path("byte_bpe_50k.json"))
    tokenfile.write_tokens(odd_documents, settings, path := scratch_path(spark, "test-tokens"))
    found = sorted(tokenfile.read_documents(spark, path).collect(), key=lambda r: r["start"])
    texts = sorted(((r["doc_id"], r["text"] or "") for r in odd_documents.collect()), key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r["doc_id"] for r in found] == [k for k, _ in texts]
    whole, start = Encoder(settings).whole, 0
    for r, (_, text) in zip(found, texts, strict=True):
        ids = whole(text) + (2).to_bytes(4, "little")
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    tokenfile.write_tokens(no_documents, settings, path := scratch_path(spark, "test-tokens"))
    assert tokenfile.read_documents(spark, path).count() == 0


def _best_fit(lengths, capacity):
    rooms = []
    for n in sorted(lengths, reverse=True):
        fit = min((r for r in rooms if r >= n), default=None)
        if fit is None:
            rooms.append(capacity - n)
        else:
            rooms[rooms.index(fit)] -= n
    return len(rooms)


def test_plan_by_counts_equals_best_fit_by_piece():
    made_up = random.Random(1)
    for _ in range(200):
        capacity = made_up.randint(5, 60)
        lengths = [made_up.randint(1, capacity) for _ in range(made_up.randint(1, 80))]
        plan = packing.plan_packing({n: lengths.count(n) for n in set(lengths)}, capacity)
        sequences = {p.sequence + k for p in plan for k in range(-(-p.count // p.each))}
        assert len(sequences) == _best_fit(lengths, capacity)
        assert sum(p.count for p in plan) == len(lengths)


def test_packed_pieces_fill_sequences_without_gaps(spark, odd_documents, no_documents):
    settings = tokenizer_json(default_path("word_bpe_49k.json"))
    rows = packing.pack_documents(odd_documents, settings).collect()
    by_sequence, by_document = defaultdict(list), defaultdict(list)
    for r in rows:
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
        by_document[r["doc_id"]].append((r["start"], r["length"]))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE_TOKENS
    assert sum(n for _, n in by_document[6]) == 60_001 and by_document[1] == [(0, 1)]
    assert len(by_document[8]) == 2
    assert packing.pack_documents(no_documents, settings).count() == 0
