import random
import re

from streetledger.llm import queries
from streetledger.llm.url_filter import classify_urls
from tests.llm.corpus import frame, read_input_table, with_conflicting_columns, words


def collect_url_verdicts(spark, pages, rules=()):
    pages_df = with_conflicting_columns(
        frame(spark, pages, "page_id long, url string, is_unwanted boolean")
    )
    return classify_urls(pages_df, rules).collect()


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.Com/x?y=/z": ("a.com", "/x", "com/", "allow"),
        "http://m.example.com/en/1#top": (
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "x://x.WWW.example.com/en/": (
            "x.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "http://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
        "http://net/es/\n": ("net", "/es/\n", "net/es/", "block"),
        "http://a.net/es": ("a.net", "/es", None, "allow"),
        "http://a.com?next=http://b.net/fr/": ("a.com", "", None, "allow"),
        "http://Я.net:80/fr/": ("Я.net:80", "/fr/", None, "allow"),
        "http://a.org" + "/ab" * 100_000: ("a.org", "/ab" * 100_000, None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = collect_url_verdicts(
        spark, [*enumerate(cases), (None, None), (None, None)], queries.URL_RULES
    )
    assert len(rows) == len(cases) + 2
    actual = {row.page_id: tuple(row[1:5]) for row in rows}
    assert actual == {**dict(enumerate(cases.values())), None: cases[None]}


def test_templates_propagate_labels_to_unlabelled_pages(spark):
    rng = random.Random(15)
    # Synthetic URL pattern -> (fraction of unwanted pages, expected template).
    url_patterns = {
        "http://shop.org/tag/{word}/page-{n}": (0.95, "/tag/*/*"),
        "http://shop.org/article/{n}.html": (0.05, "/article/*"),
        "http://wiki.org/{word}/history/{id}": (0.95, "/*/history/*"),
        "http://wiki.org/{word}/text/{id}": (0.05, "/*/text/*"),
        "http://farm.org/{n}": (0.95, "/*"),
        "http://blog.org/tag/{word}": (0.05, "/*/*"),
    }
    pages = [(-1, "http://new.org/only", True)]
    expected = {-1: ("/*", "allow")}
    for page_id, (pattern, (unwanted_rate, template)) in enumerate(
        list(url_patterns.items()) * 200
    ):
        word = "".join(words(rng, 3))
        token = f"{rng.getrandbits(128):032x}"
        label = rng.random() < unwanted_rate if page_id < 600 else None
        pages.append((page_id, pattern.format(word=word, n=page_id, id=token), label))
        expected[page_id] = template, "block" if unwanted_rate > 0.5 else "allow"
    assert {
        row.page_id: (row.template, row.verdict)
        for row in collect_url_verdicts(spark, pages)
    } == expected


def test_empty_input_returns_no_rows(spark):
    assert collect_url_verdicts(spark, []) == []


def test_url_verdicts_query_classifies_every_page(spark, data_dir):
    urls = dict(read_input_table(data_dir, "pages", "page_id", "url"))
    for row in queries.url_verdicts(spark, data_dir).collect():
        host, path = re.search(
            "://([^/?#]*)([^?#]*)", urls.pop(row.page_id) or "://"
        ).groups()
        assert (row.host, row.path) == (host.lower(), path) and row.verdict in (
            "allow",
            "block",
        )
    assert not urls
