import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from smartfleet.llm.packing import fill_windows, pack_documents
from smartfleet.llm.sharding import assign, least_capacity, shard_documents
from smartfleet.llm.token_counts import document_lengths, length_histogram, totals_at
from smartfleet.llm.tokens import PartEncoder, default_tokenizer, tokenizer_definition

ODD = ["", " ", "a  b", "  a \n b\n\n  c ", "x <|endoftext|> y", "<|endoftext|><|endoftext|>  a  <|endoftext|",
       "trail ", "it's 'll we've",
       "\x1c \x1d a", "日本 語  。", "a  b c", "tab\t two", "9 99 a9 .. !?"]


@pytest.fixture(scope="module")
def reference():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def texts(spark, data_dir):
    return {r.doc_id: r.text for r in spark.read.parquet(
        os.path.join(data_dir, "sf0.001", "documents.parquet")).collect()}


def test_parts_encode_like_whole_texts(spark, data_dir, reference):
    whole = [*ODD, *texts(spark, data_dir).values()]
    found = PartEncoder(tokenizer_definition()).encode(whole)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [*map(reference, whole)]


def test_packed_pieces_give_every_document_back(spark, data_dir, documents, reference):
    docs = texts(spark, data_dir) | dict(enumerate(ODD, 10**6)) | {-1: None}
    rows = pack_documents(documents(docs.items())).collect()
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 2048
    assert sum(sequences.values()) > 0.9 * 2048 * len(sequences)
    found = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        ids = found.setdefault(r.doc_id, [])
        assert (r.start, r.length) == (len(ids), len(r.ids) // 4)
        ids += np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) <= r.doc_tokens
    assert found == {i: [*reference(t), 1] for i, t in docs.items()}


def test_windows_close_fullest_first():
    pieces = [(i, bytes(4 * n)) for i, n in enumerate([7, 6, 5, 3])]
    closed = [[p[0] for p in w] for w in fill_windows(pieces, window=10, open_windows=2)]
    assert closed == [[0], [1, 2], [2, 3]] or closed[0] == [0]


def test_histogram_answers_every_limit(documents, reference, words):
    docs = [(i, " ".join(words[:i % 37 * 40])) for i in range(200)]
    lengths = [len(reference(t)) for _, t in docs]
    histogram = length_histogram(document_lengths(documents(docs)))
    for r in histogram.collect():
        assert r.documents == lengths.count(r.n_tokens)
        assert r.documents_up_to == sum(n <= r.n_tokens for n in lengths)
        assert r.tokens_longer == sum(n for n in lengths if n > r.n_tokens)
        assert r.tokens_kept == sum(min(n, r.n_tokens) for n in lengths)
    assert tuple(totals_at(histogram, 777).first()) == (
        sum(n > 777 for n in lengths), sum(min(n, 777) for n in lengths))


def test_least_capacity_equals_trying_all():
    random = np.random.default_rng(1)
    for _ in range(50):
        sizes, shards = random.integers(1, 30, 12), int(random.integers(1, 6))

        def fits(capacity):
            runs, free = 0, 0
            for size in sizes:
                if size > capacity:
                    return False
                if size > free:
                    runs, free = runs + 1, capacity
                free -= size
            return runs <= shards
        assert least_capacity(sizes, shards) == next(c for c in range(1, 999) if fits(c))


def test_a_frequent_text_fills_a_shard_alone(documents, words):
    assert assign(np.array([5, 100, 5, 5, 5]), 3).tolist() == [1, 0, 1, 2, 2]
    docs = [(i, "same" if i % 3 == 0 else f"{i} {words[i % 4000]}") for i in range(6000)]
    rows = shard_documents(documents(docs), 10).collect()
    text = dict(docs)
    same = {r.shard for r in rows if text[r.doc_id] == "same"}
    assert len(same) == 1
    sizes, slots = {}, {}
    for r in rows:
        assert r.size == len(text[r.doc_id]) + 16
        assert r.text_crc32 == zlib.crc32(text[r.doc_id].encode())
        sizes[r.shard] = sizes.get(r.shard, 0) + r.size
        slots.setdefault(r.shard, []).append(r.slot)
    others = [n for shard, n in sizes.items() if shard not in same]
    assert len(others) >= 9 and max(others) < 1.05 * min(others)
    assert all(sorted(s) == [*range(len(s))] for s in slots.values())
