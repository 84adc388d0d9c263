import random

import numpy as np

from smartfleet.llm.components import connected_components
from smartfleet.llm.near_duplicates import exact_groups, near_duplicate_classes
from smartfleet.llm.shingles import shingle_set


def brute_force(texts: dict[int, str]) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        w = text.lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    roots = {i: i for i in texts}
    for a in sorted(texts):
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((roots[a], roots[b]))
                roots = {i: low if r == high else r for i, r in roots.items()}
    return roots


def test_classes_equal_brute_force(documents, words):
    pick = random.Random(9)
    texts = {}
    for group in range(60):
        base = pick.choices(words, k=pick.choice([3, 8, 60, 150, 400]))
        for _ in range(pick.choice([1, 2, 3, 12])):
            copy = list(base)
            for _ in range(pick.randint(0, max(1, len(base) // 25))):
                copy[pick.randrange(len(copy))] = pick.choice(words)
            texts[pick.randrange(10**9)] = " ".join(copy)
    found = near_duplicate_classes(documents(texts.items())).collect()
    assert {r.doc_id: r.component_id for r in found} == brute_force(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_a_large_group_of_near_copies_is_one_class(documents, words):
    pick = random.Random(2)
    rows = []
    for i in range(2500):
        copy = words[:120]
        copy[pick.randrange(120)] = pick.choice(words)
        rows.append((i, " ".join(copy)))
    found = near_duplicate_classes(documents(rows)).collect()
    assert {r.component_id for r in found} == {0}


def test_shingles_follow_the_word_rule():
    assert len(shingle_set(b"A b\x0bc\td  e")) == 1
    assert np.array_equal(shingle_set(b"A b c d e"), shingle_set(b"a B c d e\n"))
    assert not np.array_equal(shingle_set("É".encode()), shingle_set("é".encode()))
    assert not np.array_equal(shingle_set(b"a b"), shingle_set(b"b a"))


def test_threshold_is_inclusive():
    one = np.arange(100, dtype=np.uint64)
    assert exact_groups([one, one[:75]]) == [[0, 1]]
    assert exact_groups([one, one[:74]]) == []
    assert exact_groups([one, one[:74], one[:80]]) == [[0, 2, 1]]


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 300)] + [
        (7, 7), (None, 3), (500, 400), (400, 500)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == (
        {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 300)} | {500: 400})
