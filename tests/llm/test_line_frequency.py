import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from smartfleet.llm.line_frequency import document_rules, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    """Counts of one text by loops over it."""
    text = text or ""
    words = WORD.findall(text)
    spans = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts = Counter(spans)
    covered = {i + j for i, span in enumerate(spans) if counts[span] > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered))


def normal_lines(text):
    return [line for line in (re.sub(r"[ \t\x0b-\r]+", " ", re.sub("[0-9]+", "0", part)).strip(" ")
                              for part in (text or "").lower().split("\n")) if line]


def plain_version(rows, share=0.02, least=10, left=0.3):
    """(doc_id, measures, base_failed, kept, boilerplate words) for (doc_id, text, host)."""
    texts, holders = defaultdict(set), defaultdict(set)
    for _, text, host in rows:
        texts[host].add(text or "")
        for line in normal_lines(text):
            holders[host, line].add(text)
    result = []
    for doc_id, text, host in rows:
        found = measures(text)
        removed = sum(len(line.split(" ")) for line in normal_lines(text)
                      if len(holders[host, line]) >= max(least, share * len(texts[host])))
        failed = found[0] < 20 or 100 * found[4] > 30 * found[0]
        result.append((doc_id, *found, failed, not failed and found[0] - removed >= left * found[0],
                       removed))
    return result


def test_whole_tables_equal_plain_version(spark, data_dir):
    for folder in (f"{data_dir}/sf0.01", f"{data_dir}/odd"):
        rows = [(r.doc_id, r.text, r.source)
                for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
        found = [tuple(r) for r in document_rules(spark, folder).collect()]
        assert sorted(found, key=str) == sorted(plain_version(rows), key=str)


def test_lines_shared_within_a_host_are_taken_away(spark, words):
    notice = " ".join(words[:30])
    rows = []
    for i in range(60):
        own = " ".join(words[40 + 20 * i:60 + 20 * i])
        rows += [(i, f"{notice.upper()}  {i}\n{own}", "a"),     # keeps 20 of 51 words
                 (100 + i, f"{notice} 7\n{own[:40]}", "a"),     # keeps a few words
                 (200 + i, f"{own}\n{own[::-1]}", "a"),         # shares nothing
                 (300 + i, f"{notice}\n{own[:40]}", "b" if i < 9 else None if i < 30 else "c"),
                 (400 + i, " ".join(words[2000:2060]), "a")]    # one text, copied
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs = docs.select("*", *(F.lit("z").alias(c) for c in ("host", "line", "row", "words", "of")))
    found = [tuple(r) for r in quality_rules(docs).collect()]
    assert sorted(found) == sorted(plain_version(rows))
    kept = {r[0] for r in found if r[7]}
    assert kept == {*range(60), *range(200, 260), *range(300, 309), *range(400, 460)}


def test_odd_rows(odd_documents):
    docs = odd_documents.withColumn("source", F.when(F.col("doc_id") != 9, F.col("source")))
    rows = [(r.doc_id, r.text, r.source) for r in docs.collect()]
    found = [tuple(r) for r in quality_rules(docs).collect()]
    assert sorted(found, key=str) == sorted(plain_version(rows), key=str)
    assert len(found) == 11
    assert quality_rules(docs.limit(0)).collect() == []
