"""Every operator takes odd rows, empty tables and extra columns with clashing names."""

import random

import pytest
from pyspark.sql import functions as F

from smartfleet.llm import (
    decontamination, fingerprints, near_duplicates, packing, quality, secret_scan, sharding,
    token_counts, toxicity, url_filter)

CLASHING = ("component_id", "digest", "part", "group", "shard", "score", "label", "found",
            "ids", "n_tokens", "item_id", "node", "root", "host", "blocks")


@pytest.fixture
def labels(spark):
    return spark.createDataFrame(
        [(None, 1, 1), (4, 1, 1), *((i, None if i == 4 else i % 2, i % 2) for i in range(1, 10))],
        "doc_id long, quality int, toxic int")


@pytest.fixture
def benchmark(spark, words):
    return spark.createDataFrame([(1, " ".join(words[:30])), (2, None), (None, ""), (3, "x")],
                                 "item_id long, text string")


def operators(labels, benchmark):
    return {
        "signatures": near_duplicates.near_duplicate_classes,
        "edits": fingerprints.edited_fingerprints,
        "prints": fingerprints.document_fingerprints,
        "lengths": token_counts.document_lengths,
        "quality": lambda d: quality.quality_scores(d, labels),
        "toxicity": lambda d: toxicity.toxicity_scores(d, labels),
        "shards": sharding.shard_documents,
        "secrets": secret_scan.without_secrets,
    }


def test_one_row_for_each_row(odd_documents, labels, benchmark):
    wide = odd_documents.select("*", *(F.lit("x").alias(c) for c in CLASHING))
    for name, operator in operators(labels, benchmark).items():
        assert len(operator(wide).collect()) == 11, name


def test_empty_tables(odd_documents, labels, benchmark):
    nothing = odd_documents.limit(0)
    for name, operator in operators(labels.limit(0), benchmark.limit(0)).items():
        assert operator(nothing).collect() == [], name
    assert packing.pack_documents(nothing).collect() == []
    assert decontamination.benchmark_matches(nothing, benchmark).collect() == []
    assert decontamination.benchmark_matches(odd_documents, benchmark.limit(0)).collect() == []
    assert token_counts.length_histogram(token_counts.document_lengths(nothing)).collect() == []


def test_odd_rows_have_defined_results(odd_documents, labels, benchmark):
    found = near_duplicates.near_duplicate_classes(odd_documents).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} >= {
        (1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (4, 196, 4, True),
        (5, 196, 4, False), (6, 1, 6, True), (None, 196, None, True)}
    held = decontamination.benchmark_matches(odd_documents, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in held} == {(4, 1), (5, 1), (9, 1), (None, 1)}
    kept = near_duplicates.keep_one_of_each(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4, 6, 7, 8, 9]


def test_filters_judge_rows_that_share_an_id_or_have_none(spark, documents, words):
    one, other, passage = (" ".join(words[i:i + 60]) for i in (0, 100, 200))
    docs = documents([(1, one), (1, one), (2, one), (2, other), (None, other), (None, passage),
                      (3, passage), (None, None), (None, None)])
    docs = docs.select("*", *(F.lit("x").alias(c) for c in CLASHING))

    def kept(found):
        assert found.columns == docs.columns
        return sorted(((r.doc_id, r.text) for r in found.collect()), key=str)

    assert kept(near_duplicates.keep_one_of_each(docs)) == sorted(
        [(1, one), (2, other), (3, passage), (None, None)], key=str)
    items = spark.createDataFrame([(1, other)], "item_id long, text string")
    assert kept(decontamination.without_benchmark(docs, items)) == sorted(
        [(1, one), (1, one), (2, one), (None, passage), (3, passage), (None, None), (None, None)],
        key=str)


def test_toxic_rows_without_an_id_are_dropped(spark, documents, words):
    pick = random.Random(3)
    # "vilgrok" stands in for a toxic word
    rows = [(i, " ".join([*pick.choices(words[:300], k=20), *["vilgrok"] * (i % 2)]))
            for i in range(600)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(600)], "doc_id long, toxic int")
    docs = documents([*rows, (None, rows[1][1]), (None, rows[0][1]), (0, rows[1][1])])
    found = [(r.doc_id, "vilgrok" in r.text)
             for r in toxicity.without_toxic(docs, labels).collect()]
    assert not any(toxic for _, toxic in found)
    assert len(found) == 301 and (None, False) in found


def test_pages_without_urls_or_html(spark):
    schema = "page_id long, url string, html string, found string, name string"
    pages = spark.createDataFrame([(1, None, None, "", ""), (1, "", "", "", ""),
                                   (None, "http://a.com", None, "", "")], schema)
    assert {tuple(r) for r in url_filter.judge_pages(pages).collect()} == {
        (1, "", "", None, "allow"), (None, "a.com", "", None, "allow")}
    assert url_filter.judge_pages(pages.limit(0)).collect() == []
