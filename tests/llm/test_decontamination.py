"""Benchmark passages in repetitive texts, short items, and a plain search on small texts."""

import random
import time
import tracemalloc

from smartfleet.llm.decontamination import EDITS, STRIDE, WINDOW, Windows, normal

DASHES = ("a few words that stand before the line\n" + "-" * 300
          + "\nand a few words that come after it, so that the item is as long as others are here")


def plain_search(items, text):
    """Items with a window in ``text`` within the edit budget, by full alignment."""
    data, found = normal(text), set()
    for item_id, item in items:
        whole = normal(item)
        last = max(0, len(whole) - WINDOW)
        for start in [*range(0, last, STRIDE), last]:
            window = whole[start:start + WINDOW]
            row = [0] * (len(data) + 1)
            for i, a in enumerate(window, 1):
                before, row = row, [i]
                for j, b in enumerate(data, 1):
                    row.append(min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (a != b)))
            if min(row) <= int(len(window) * EDITS):
                found.add(item_id)
    return found


def test_matches_equal_a_plain_search(words):
    pick = random.Random(6)
    items = [(i, " ".join(pick.choices(words, k=n))) for i, n in enumerate((6, 9, 16, 20))]
    windows = Windows(items)
    for _ in range(25):
        _, item = pick.choice(items)
        start = pick.randrange(len(item) // 2)
        part = list(item[start:start + pick.randint(60, 130)])
        for _ in range(pick.randint(0, 12)):
            part[pick.randrange(len(part))] = pick.choice(["", "x", "yz"])
        text = f"{pick.choice(words)} {''.join(part)} {pick.choice(words)}"
        assert set(windows.matches(text)) == plain_search(items, text)


def test_repetitive_texts_take_bounded_time_and_memory():
    windows = Windows([(1, DASHES), (2, "sing la li lo and la again " * 9)])
    for text in ("-" * 1_000_000, "- " * 500_000, "sing la li lo and la again " * 36_000):
        tracemalloc.start()
        start = time.process_time()
        found = windows.matches(text)
        assert time.process_time() - start < 20
        assert tracemalloc.get_traced_memory()[1] < 200_000_000
        tracemalloc.stop()
        assert set(found) == ({2} if "la" in text else set())
    assert set(windows.matches("x " + DASHES.replace("\n", " "))) == {1}


def test_short_items_are_found_as_whole_words():
    windows = Windows([(1, "what is two plus two"), (2, "yes"), (3, "name one river"), (4, "yes")])
    assert set(windows.matches("So, WHAT is two  plus two? Name one river.")) == {1, 3}
    assert windows.matches("somewhat is two plus two; name one riverbank, yes") == {}
