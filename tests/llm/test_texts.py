import hashlib
import random
import string

import numpy as np

from smartfleet.llm import decontamination, fingerprints, quality, secret_scan, toxicity
from smartfleet.llm.url_filter import judge_pages


def edited(text, count, pick):
    text = list(text)
    for _ in range(count):
        text[pick.randrange(len(text))] = pick.choice("abcdefgh")
    return "".join(text)


def test_benchmark_passages_within_the_edit_budget(spark, documents, words):
    pick = random.Random(3)
    items = [(i, " ".join(words[40 * i:40 * i + 40])) for i in range(8)]
    around = " ".join(words[1000:1300])
    docs = [(0, around)]
    for i, text in items:
        docs += [(10 * i + 1, f"{around} {text.upper()} {around}"),
                 (10 * i + 2, f"{around}\n{edited(text, 6, pick)}\n{around}"),
                 (10 * i + 3, f"{around} {text[:190]}"),
                 (10 * i + 4, f"{around} {text[:40]} {around}")]
    found = decontamination.benchmark_matches(
        documents(docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {
        (10 * i + k, i) for i in range(8) for k in (1, 2, 3)}


def test_excerpts_are_found_wherever_they_begin(words):
    item, around = " ".join(words[:60]), " ".join(words[1000:1040])
    windows = decontamination.Windows([(1, item)])
    for length in (100, 120, 140, 170):
        for start in range(len(item) - length):
            assert windows.matches(f"{around} {item[start:start + length]} {around}")


def test_banded_alignment_equals_the_full_one():
    pick = random.Random(5)
    for _ in range(40):
        window = "".join(pick.choices("abc", k=30))
        at = pick.randrange(20)
        data = "x" * at + edited(window, 3, pick)[pick.randrange(2):] + "y" * 20
        row = [0] * (len(data) + 1)
        for i, a in enumerate(window, 1):
            new = [i]
            for j, b in enumerate(data, 1):
                new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
            row = new
        assert decontamination.fewest_edits(window.encode(), data.encode(), at - 6, 13) == min(row)


def test_chunks_resist_shifts_and_measure_containment(words):
    text = " ".join(words[:2000]).encode()
    own = fingerprints.fingerprint(text)
    moved = fingerprints.fingerprint(b"inserted " + text[:3000] + b"!" + text[3000:])
    assert fingerprints.containment(own, moved) > 0.97
    part = fingerprints.fingerprint(text[:len(text) // 4])
    assert fingerprints.containment(part, own) > 0.97
    assert 0.2 < fingerprints.containment(own, part) < 0.3
    assert b"".join(text[a:b] for a, b in zip(
        [0, *fingerprints.chunk_ends(text)], fingerprints.chunk_ends(text))) == text


def test_edits_take_the_next_document_by_descending_id(documents, words):
    docs = {i * 7: " ".join(words[i:i + i % 50]) for i in range(300)}
    order = sorted(docs, reverse=True)
    after = dict(zip(order, order[1:] + order[:1]))
    rows = fingerprints.edited_fingerprints(documents(docs.items())).collect()
    assert {r.doc_id for r in rows} == set(docs)
    for r in rows:
        own, other = docs[r.doc_id], docs[after[r.doc_id]]
        cut = len(own) // 3
        text = own[:len(own) - cut] + other[:cut]
        assert r.edited_sha256 == hashlib.sha256(text.encode()).hexdigest()


# All credentials below are made up for these tests.

def test_known_forms_of_secrets():
    def spans(text):
        return [(secret_scan.KINDS[k], text[a:b]) for a, k, b in secret_scan.find_secrets(text)]
    assert spans('PassWord : "abcdefghijkl"') == [("assign", 'PassWord : "abcdefghijkl')]
    assert spans("password=short api_key=short") == []
    assert spans("id AKIA" + "A1" * 7) == [("access", "AKIA" + "A1" * 7)]
    assert spans("id AKIA" + "A1" * 6) == []
    assert spans("0123456789abcdef 0123456789abcde") == [("hex", "0123456789abcdef")]
    assert spans("é token=ſecretſecret1") == []


def test_novelty_finds_random_strings_near_sensitive_words():
    kinds = lambda text: [k for _, k, _ in secret_scan.find_secrets(text)]
    assert kinds("the bearer is Zq7RkT2mXw9LpV4sHd8J") == [3]
    assert kinds("the colour is Zq7RkT2mXw9LpV4sHd8J") == []
    assert kinds("bearer of password_reset_token1 here") == []
    again = "x1y2-build-of-today-77 "
    assert kinds(again * 3 + "bearer " + again) == []


def test_private_keys_and_wrapped_values_are_found_whole():
    pick = random.Random(6)
    draw = lambda n: "".join(pick.choices(string.ascii_letters + string.digits + "+/", k=n))
    lines = [draw(64) for _ in range(24)] + [draw(21) + "1=="]
    marks = [f"-----{m} RSA PRIVATE KEY-----" for m in ("BEGIN", "END")]
    for brk in ("\n", "\r\n", "\\n", '\\n"\n    "'):
        key = brk.join([marks[0], *lines, marks[1]])
        assert secret_scan.redacted(f"the key {key} ends") == "the key [secret] ends"
        assert len(secret_scan.find_secrets(f"token {key} token {key}")) == 2
        cut = brk.join([marks[0], *lines[:9]])
        assert secret_scan.redacted(f"the key {cut}") == "the key [secret]"
        value = brk.join([*lines[:5], "x7Rk2="])
        assert secret_scan.redacted(f"bearer {value}\nDone\n") == "bearer [secret]\nDone\n"
    assert secret_scan.redacted(f"bearer {lines[0]}\nexpires_in: 3600") == (
        "bearer [secret]\nexpires_in: 3600")


def test_random_strings_of_any_alphabet_are_novel_and_names_are_not():
    pick = random.Random(7)
    found = lambda value: len(secret_scan.find_secrets(f"the bearer is {value} here"))
    for letters in (string.ascii_letters, string.ascii_lowercase, "0123456789ABCDEF",
                    string.ascii_uppercase + "234567", string.ascii_letters + string.digits + "+/"):
        for length in (24, 64, 256, 1024, 5000):
            assert sum(found("".join(pick.choices(letters, k=length))) for _ in range(20)) >= 19
    for name in ("internationalization", "getUserAccessTokenFromRequest", "=" * 40,
                 "/usr/local/lib/python3/site-packages", "kubernetes-dashboard-token"):
        assert not found(name)


def test_a_repeated_secret_is_found_at_every_place():
    value = "Zq7RkT2mXw9LpV4sHd8JbN3c"
    for between in (0, 900, 2030, 5000):
        text = f"Authorization: Bearer {value}\n{'GET /a ' * (between // 7)}\nbearer {value}"
        assert secret_scan.redacted(text).count("[secret]") == 2


def test_masked_texts_keep_everything_else(documents):
    rows = [(1, "a token=0123456789abcdef01 b"), (2, None), (3, "clean")]
    found = secret_scan.without_secrets(documents(rows)).orderBy("doc_id").collect()
    assert [(r.text, r.n_chars) for r in found] == [
        ("a [secret] b", 12), (None, None), ("clean", 5)]


def test_toxicity_learns_words_and_their_misspellings(words):
    pick = random.Random(8)
    bad = ["grumblesnark", "vilefang", "rottenclod"]  # stand for insults

    def text(toxic):
        found = pick.choices(words[:800], k=pick.randint(5, 200))
        for _ in range(toxic * pick.randint(1, 3)):
            found.insert(pick.randrange(len(found)), pick.choice(bad))
        return " ".join(found)
    labels = np.array([float(i % 4 == 0) for i in range(1200)])
    scores = toxicity.Toxicity(toxicity.train([text(int(y)) for y in labels], labels))
    held = [int(i % 4 == 0) for i in range(400)]
    right = sum((s >= 0.5) == y for s, y in zip(scores([text(y) for y in held]), held))
    assert right > 390
    odd, plain = scores(["some grumblesnarkk here", "some words here"])
    assert odd > 0.5 > plain


def test_quality_separates_structure(words):
    pick = random.Random(8)

    def text(good):
        found = pick.choices(words, k=pick.randint(20, 200))
        return " ".join(found) if good else " ".join(w + "###" for w in found)
    labels = np.array([float(i % 5 > 0) for i in range(600)])
    scores = quality.quality_scorer(quality.train([text(y) for y in labels], labels))
    held = [i % 5 > 0 for i in range(200)]
    assert sum((s >= 0.3) == y for s, y in zip(scores([text(y) for y in held]), held)) > 195


def test_pair_sum_identity():
    random = np.random.default_rng(1)
    weights, vectors = random.normal(size=9), random.normal(size=(9, 3))
    numbers, values = np.array([1, 4, 8, 2, 3]), random.normal(size=5)
    logits, _, _ = quality._forward(weights, vectors, 0.5, numbers, values, np.array([0, 3]))
    for got, part in zip(logits, (slice(0, 3), slice(3, 5))):
        n, x = numbers[part], values[part]
        pairs = sum(vectors[n[i]] @ vectors[n[j]] * x[i] * x[j]
                    for i in range(len(n)) for j in range(i))
        assert np.isclose(got, 0.5 + weights[n] @ x + pairs)


def test_rules_and_aliases(spark):
    link = '<link rel="canonical" href="{}">'
    pages = spark.createDataFrame([
        (1, "http://x.org/a?q", link.format("https://q.net/fr/1")),
        (2, "http://x.org/b", '<META HTTP-EQUIV=refresh content="0; URL=/a?q">'),
        (3, "http://y.org/c", link.format("http://A.com/")),
        (4, "http://y.org/c", link.format("https://q.net/es/")),
        (5, "https://WWW.example.com/en/#x", link.format("https://q.net/fr/1")),
        (6, "https://m.example.com/en/x", None), (7, "https://notexample.com/en/", None),
        (8, "https://example.com", None)], "page_id long, url string, html string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_pages(pages).collect()}
    assert found[3][2:] == found[4][2:] == (None, "allow")  # one alias is allowed explicitly
    assert found[5] == ("www.example.com", "/en/", "www.example.com/en/", "allow")
    assert found[6][2:] == ("example.com/en/", "block")
    assert found[7][2:] == ("com/", "allow")
    assert found[8] == ("example.com", "", None, "allow")
    assert found[1][2:] == found[2][2:] == (None, "allow")  # joined to 5 by the same target
    fewer = {r.page_id: r.verdict for r in judge_pages(pages.where("page_id < 3")).collect()}
    assert fewer == {1: "block", 2: "block"}
