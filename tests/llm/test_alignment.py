import hashlib
import random
from collections import Counter
from itertools import accumulate

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from smartfleet.llm.alignment import (
    align_tokenizers, aligned_groups, default_piece_model, document_alignment)
from smartfleet.llm.tokens import byte_alphabet, default_tokenizer

ODD = ["  two  blanks  ", "line\n end \t tab", " ", "a ", "日本語 𝒳é", "a ▁ b", "▁",
       "<s> <|endoftext|> <0x41> </s>", "x" * 3000, "\x00\x1c \x1d", "ﬁ ｆull é", "don't  stop's"]


@pytest.fixture(scope="module")
def encoders():
    """Whole texts, encoded by each library, as ids with their bytes."""
    byte_level = Tokenizer.from_file(default_tokenizer())
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=default_piece_model())
    alphabet = byte_alphabet()

    def a(text):
        found = byte_level.encode(" " + text, add_special_tokens=False)
        return found.ids, [bytes(alphabet[c] for c in token) for token in found.tokens]

    def b(text):
        ids = pieces.encode(text)
        tokens = [pieces.id_to_piece(i) for i in ids]
        return ids, [bytes([int(t[3:5], 16)]) if t.startswith("<0x") and len(t) == 6
                     else t.replace("▁", " ").encode() for t in tokens]
    return a, b


def groups_by_sets(a, b):
    """The groups between ends that both sets hold."""
    groups, i, k = [], 0, 0
    for end in sorted({*a} & {*b}):
        j, m = a.index(end) + 1, b.index(end) + 1
        groups.append((i, j, k, m))
        i, k = j, m
    return groups


def test_dividing_at_shared_ends_equals_sets():
    pick = random.Random(8)
    assert aligned_groups([], []) == []
    for _ in range(500):
        n = pick.randint(1, 40)
        a, b = (sorted({n, *pick.sample(range(1, n + 1), pick.randint(1, n))}) for _ in "ab")
        assert aligned_groups(a, b) == groups_by_sets(a, b)


def plain_version(texts, encoders):
    """By whole texts and sets: counts, digest and links, then strengths over all texts."""
    rows = []
    for text in texts:
        (a, a_bytes), (b, b_bytes) = (encode(text or "") for encode in encoders)
        whole = f" {text}".encode()
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            rows.append((0, 0, 0, "", []))
            continue
        found = groups_by_sets([*accumulate(map(len, a_bytes))], [*accumulate(map(len, b_bytes))])
        written = ";".join(",".join(map(str, a[i:j])) + "|" + ",".join(map(str, b[k:m]))
                           for i, j, k, m in found)
        rows.append((len(a), len(b), len(found), hashlib.sha256(written.encode()).hexdigest(),
                     [(a[j - 1], b[m - 1]) for _, j, _, m in found]))
    counts = Counter(link for row in rows for link in row[4])
    best = {}
    for (_, piece), n in counts.items():
        best[piece] = max(n, best.get(piece, 0))
    return [(*row, len(links), sum(counts[x] == best[x[1]] for x in links),
             sum(counts[x] for x in links)) for *row, links in rows]


COLUMNS = ("n_a", "n_b", "n_groups", "groups_sha256", "n_links", "n_best", "count_sum")


def test_whole_table_equals_plain_version(spark, data_dir, encoders):
    folder = f"{data_dir}/sf0.001"
    rows = spark.read.parquet(f"{folder}/documents.parquet").collect()
    found = {r.doc_id: tuple(r[c] for c in COLUMNS)
             for r in document_alignment(spark, folder).collect()}
    assert found == dict(zip((r.doc_id for r in rows),
                             plain_version([r.text for r in rows], encoders)))


def test_odd_texts(documents, odd_documents, encoders):
    docs = documents(enumerate(ODD, 100)).unionByName(odd_documents.where("length(text) < 60000"))
    docs = docs.select("*", *(F.lit("z").alias(c) for c in ("links", "link", "n", "n_a")))
    texts = [(r.doc_id, r.text) for r in docs.collect()]
    found = [(r.doc_id, *(r[c] for c in COLUMNS)) for r in align_tokenizers(docs).collect()]
    expected = plain_version([t for _, t in texts], encoders)
    assert sorted(found, key=str) == sorted(
        ((i, *row) for (i, _), row in zip(texts, expected)), key=str)
    assert align_tokenizers(docs.limit(0)).collect() == []
