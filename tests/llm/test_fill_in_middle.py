import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from smartfleet.llm.fill_in_middle import (
    WideCharacters, document_middles, fill_in_middle, rearrange, restored)

TEXTS = ["", "plain words only", "é", "aé日𝒳b", "日本語" * 40 + "x", "𝒳" * 9, "a <S> mark", "x" * 999,
         "tail é"]


def test_positions_convert_both_ways():
    for text in TEXTS:
        data = text.encode()
        wide = WideCharacters(np.frombuffer(data, np.uint8))
        begins = [len(text[:i].encode()) for i in range(len(text) + 1)]
        assert wide.to_bytes(np.arange(len(text) + 1)).tolist() == begins
        assert wide.to_characters(np.arange(len(data) + 1)).tolist() == [
            sum(b < at for b in begins[:-1]) for at in range(len(data) + 1)]


def plain_version(doc_id, text):
    """The same by slicing strings, as (n, form, output)."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    n = len(text)
    a, b = sorted(x % (n + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    p, m, s = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", a, b - a, f"<P>{p}<S>{s}<M>{m}"


def test_equals_slicing_strings(documents, odd_documents):
    docs = documents([(i, TEXTS[i % len(TEXTS)]) for i in range(300)]).unionByName(odd_documents)
    docs = docs.select("*", *(F.lit("z").alias(c) for c in ("form", "n", "made", "first", "h1")))
    texts = sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)
    found = fill_in_middle(docs)
    rows = sorted((tuple(r) for r in found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "text").collect()), key=str)
    assert rows == sorted(((i, *plain_version(i, t)) for i, t in texts), key=str)
    assert {r[2] for r in rows} == {"plain", "psm", "spm"}
    back = found.select("doc_id", restored(F.col("text"), F.col("form")))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(
        ((i, t or "") for i, t in texts), key=str)
    assert fill_in_middle(docs.limit(0)).collect() == []


def test_cuts_in_bytes_fall_between_characters(documents):
    docs = documents([(i, "aé日𝒳b" * 30) for i in range(50)])
    found = fill_in_middle(docs, unit="bytes", plain_percent=0)
    assert {r[0] for r in found.select(restored(F.col("text"), F.col("form"))).collect()} == {
        "aé日𝒳b" * 30}
    at = rearrange(F.col("text"), F.lit(2), F.lit(11), F.lit("psm"), "bytes")
    row = documents([(1, "aé日𝒳b")]).select(at.alias("r")).first().r
    assert tuple(row) == ("<P>aé<S><M>日𝒳b", 2, 3)
    with pytest.raises(ValueError):
        rearrange(F.col("text"), F.lit(0), F.lit(0), F.lit("psm"), "words")


def test_whole_table_is_restored(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = document_middles(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        *head, output = plain_version(r.doc_id, texts[r.doc_id])
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == tuple(head)
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
