import random
from urllib.parse import urljoin

from smartfleet.llm.url_filter import RULES, judge_pages

SCHEMA = "page_id long, url string, html string"
LINK = '<link rel="canonical" href="{}">'


def verdicts(spark, rows):
    return {r.page_id: r.verdict for r in judge_pages(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_urls_without_a_name_share_nothing(spark):
    assert verdicts(spark, [
        (1, None, LINK.format("https://q.net/fr/1")), (2, None, None), (3, "nothing", None),
        (4, "http://x.org/a", LINK.format("mailto:me")), (5, "", LINK.format("https://q.net/fr/1")),
    ]) == dict.fromkeys(range(1, 6), "allow")


def test_a_url_within_a_query_is_not_the_target(spark):
    assert verdicts(spark, [
        (1, "http://x.org/a", LINK.format("/go?to=https://q.net/fr/1")),
        (2, "http://x.org/b", LINK.format("go?to=https://q.net/fr/1")),
        (3, "http://x.org/c", LINK.format("https://q.net/fr/1?from=http://a.com/")),
        (4, "http://x.org/c?", None)]) == {1: "allow", 2: "allow", 3: "block", 4: "allow"}


def test_pages_that_differ_in_their_query_are_different(spark):
    assert verdicts(spark, [
        (1, "http://x.org/i.php?id=1", LINK.format("https://q.net/fr/1")),
        (2, "http://x.org/i.php?id=2", LINK.format("https://q.org/1")),
        (3, "http://x.org/i.php?id=1#part", None)]) == {1: "block", 2: "allow", 3: "block"}


def by_graph_search(rows):
    """The verdicts by walking from each url over all links."""
    def name(url):
        rest = (url or "").partition("://")[2].partition("#")[0]
        host = rest.partition("?")[0].partition("/")[0]
        return host.lower() + rest[len(host):]

    def rule(page):
        host, _, path = page.partition("?")[0].partition("/")
        path = "/" + path if "/" in page.partition("?")[0] else ""
        fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host))
                and path.startswith(r.path)]
        return max(fits, key=lambda r: len(r.host + r.path)).verdict if fits else None

    links = {}
    for _, url, target in rows:
        if name(url) and target:
            a, b = name(url), name(urljoin(url, target))
            links.setdefault(a, set()).add(b)
            links.setdefault(b, set()).add(a)
    result = {}
    for page_id, url, _ in rows:
        seen, ahead = {name(url)}, [name(url)]
        while ahead:
            new = links.get(ahead.pop(), set()) - seen
            seen |= new
            ahead += new
        found = {rule(page) for page in seen if page}
        spread = "block" if "block" in found and "allow" not in found else "allow"
        result[page_id] = rule(name(url)) or spread
    return result


def test_aliases_equal_a_graph_search(spark):
    pick = random.Random(5)
    hosts = ["q.net", "x.org", "Y.org", "z.de", "m.example.com", "w.org", "v.org", "a.com"]
    urls = [f"http://{h}/{p}{q}" for h in hosts for p in ("fr/1", "en/", "b", "c/d")
            for q in ("", "?i=1", "?i=2")]
    targets = [*urls, None, None, None, None, "/b?i=1", "e", "?i=2", "//z.de/b", "/go?u=http://q.net/fr/1"]
    for size in (15, 60):
        rows = [(i, pick.choice(urls), pick.choice(targets)) for i in range(size)]
        assert verdicts(spark, [(i, u, t and LINK.format(t)) for i, u, t in rows]) == (
            by_graph_search(rows))
