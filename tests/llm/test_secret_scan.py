"""Known forms against a plain statement of them, and time on repetitive texts.

All keys and passwords here are made up for the tests.
"""

import random
import re
import time

import pytest

from smartfleet.llm.secret_scan import KINDS, document_secrets, find_secrets

NAMES = re.compile(r"password|passwd|secret|token|api_?key", re.IGNORECASE | re.ASCII)
VALUE = set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_.=-")


def runs(text, characters, shortest):
    """Longest stretches of the given characters."""
    start = None
    for i, c in enumerate(text + "\n"):
        if c in characters and start is None:
            start = i
        elif c not in characters and start is not None:
            if i - start >= shortest:
                yield start, i
            start = None


def known_forms(text):
    """Assignments, access keys and hexadecimal strings, character by character."""
    found, at = [], 0
    while name := NAMES.search(text, at):
        i = name.end()
        i += text[i:i + 1] in ("'", '"') and i < len(text)
        while text[i:i + 1] == " ":
            i += 1
        if text[i:i + 1] not in (":", "=") or i >= len(text):
            at = name.start() + 1
            continue
        i += 1
        while text[i:i + 1] == " ":
            i += 1
        i += text[i:i + 1] in ("'", '"') and i < len(text)
        end = i
        while end < len(text) and text[end] in VALUE:
            end += 1
        if end == i:
            at = name.start() + 1
            continue
        if end - i >= 12:
            found.append((name.start(), 0, end))
        at = end
    upper = set("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789")
    for start, end in runs(text, upper, 18):
        key = text.find("AKIA", start, end)
        if key >= 0 and end - key >= 18:
            found.append((key, 1, end))
    found += [(start, 2, end) for start, end in runs(text, set("0123456789abcdef"), 16)]
    return sorted(found)


def test_known_forms_equal_a_plain_version(spark, data_dir):
    pick = random.Random(2)
    parts = ["password", "Token", "api_key", "APIKEY", "secret", '"', "'", " ", ":", "=", "\n", "é",
             "AKIA", "Q7" * 8, "0f" * 9, "abc", "9c1d-x_Z/+.8", "--", "ſecret"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 30))) for _ in range(4000)]
    for text in texts:
        assert [s for s in find_secrets(text) if s[1] != 3] == known_forms(text), text
    folder = f"{data_dir}/sf0.01"
    texts = {r.doc_id: r.text or "" for r in
             spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in document_secrets(spark, folder).collect():
        known = [s for s in r.spans.split(",") if s and not s.startswith("novel")]
        assert known == [f"{KINDS[k]}:{a}:{b}" for a, k, b in known_forms(texts[r.doc_id])]


@pytest.mark.parametrize("text", ["token_", "password", "secret ", "api_key=", "token \n \n",
                                  "token" + "x9Kq" * 50])
def test_time_grows_with_the_text(text):
    found, took = find_secrets(text * (20_000 // len(text))), []
    for size in (200_000, 800_000):
        start = time.process_time()
        find_secrets(text * (size // len(text)))
        took.append(time.process_time() - start)
    assert took[1] < 0.2 or took[1] < 8 * took[0]  # four times the text
    assert len(found) <= 20_000


def test_a_value_behind_several_names_is_found():
    value = "kX7" + "pQ9zR2vB8mW4tY6c"
    text = f"the session_token_for_user_password_{value} was sent"
    (start, kind, end), = find_secrets(text)
    assert (kind, text[start:end]) == (3, f"_for_user_password_{value}") or (
        text[start:end].endswith(value))
