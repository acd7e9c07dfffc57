"""URL filtering tests. All URLs are fictional."""

import re
from collections import defaultdict
from random import Random

from pyspark.sql.functions import col, expr

from bindery.llm.joins import MAX_BROADCAST_ROWS_SETTING
from bindery.llm.queries import url_verdicts
from bindery.llm.urls import filter_urls
from tests.comparison import assert_same_rows
from tests.llm.corpora import make_corpus_df, stored_rows, write_corpus

RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.net/en/",
        "://",
        "http://net",
        "http://NET/",
        "http://internet/",
    ),
    *(
        "http://a.EXAMPLE.net/en/x?q=/de/#y",
        "http://notexample.net/en/",
        "http://example.net/EN/",
    ),
    *(
        "http://example.com:80/de/",
        "http://example.com?/de/",
        "x://İ.org/fr/\n//a://b.net/",
    ),
    *("http://example.org" + "/deep" * 500, "http://example.org/" + "long" * 20_000),
]


def base_result(page):
    without_scheme = (page["url"] or "").partition("://")[2]
    host, path = re.match("([^/?#]*)([^?#]*)", without_scheme).groups()
    host = host.encode().lower().decode()

    def matches_rule(rule):
        domain, slash, path_prefix = rule.partition("/")
        return f".{host}".endswith(f".{domain}") and path.startswith(
            slash + path_prefix
        )

    rule = max(filter(matches_rule, RULES), key=len, default=None)
    return page["page_id"], host, path, rule, RULES.get(rule)


def test_longest_matching_rule_takes_precedence(spark, sample_dir, tmp_path):
    edge_cases = [
        {"page_id": n % 4 or None, "url": url}
        for n, url in enumerate(EDGE_CASE_URLS * 2)
    ]
    pages = [*stored_rows(sample_dir, "pages"), *edge_cases]
    verdicts_df = url_verdicts(spark, write_corpus(tmp_path, pages=pages))
    rule_verdicts_df = verdicts_df.select(
        "page_id", "host", "path", "rule", expr("nvl2(rule, verdict, NULL)")
    )
    assert_same_rows(rule_verdicts_df, map(base_result, pages))
    learned_verdicts_df = verdicts_df.where("rule IS NULL").select("verdict").distinct()
    assert_same_rows(learned_verdicts_df, [("allow",), ("block",)])


def test_similar_branches_merge_and_bad_templates_block_unlabelled_pages(
    spark, configure
):
    configure(MAX_BROADCAST_ROWS_SETTING, -1)
    names = [a + b for a in "klmno" for b in "rstu"]
    labelled = {
        f"shop.test/{part}/{name}": "good"
        for part in ("news", "blog")
        for name in names
    }
    labelled |= {f"shop.test/ads/{name}": "bad" for name in names} | {
        "shop.test/ads/x": "good"
    }
    labelled |= {f"mill.test/item-{n}/a/b/c": "bad" for n in range(5)} | {
        "once.test/ads/x": "bad"
    }
    unlabelled = {
        "shop.test/ads/new": ("/ads/*", "block"),
        "shop.test/help/new": ("/*/*", "allow"),
        "mill.test/item-77/a/other/c": ("/item-{n}/a/*/c", "block"),
        "mill.test/item-77/a/other": ("/item-{n}/a/*", "allow"),
        "once.test/ads/y": ("/*/*", "allow"),
        "new.test": ("", "allow"),
    }
    pages = [{"url": f"http://{url}", "html": label} for url, label in labelled.items()]
    pages += [
        {"page_id": n, "url": f"http://{url}"} for n, url in enumerate(unlabelled)
    ]
    pages_df = make_corpus_df(spark, pages, "pages")
    is_bad = col("html") == "bad"
    verdicts_df = filter_urls(pages_df, is_bad).dropna(subset="page_id")
    expected = [(n, *outcome) for n, outcome in enumerate(unlabelled.values())]
    assert_same_rows(verdicts_df.select("page_id", "template", "verdict"), expected)


def run_url_filter(spark, labelled):
    pages = [
        {
            "page_id": n,
            "url": f"http://deep.test{path}",
            "html": "bad" if is_bad else "good",
        }
        for n, (path, is_bad) in enumerate(labelled)
    ]
    return filter_urls(make_corpus_df(spark, pages, "pages"), col("html") == "bad")


def test_branches_are_distinguished_at_any_depth(spark):
    prefixes = ["/a/b/c/d/e/f", "/deep" * 500]
    labelled = [
        (f"{p}/{part}/x", part == "casino")
        for p in prefixes
        for part in ("casino", "docs")
    ]
    expected = [
        (path, "block" if is_bad else "allow") for path, is_bad in labelled * 20
    ]
    assert_same_rows(
        run_url_filter(spark, labelled * 20).select("path", "verdict"), expected
    )


def reference_templates(pages, template=""):
    """Yield (page_id, template) for each page by building the path tree level by level."""
    yield from ((page_id, template) for page_id, segments, _ in pages if not segments)
    descendants = [page for page in pages if page[1]]
    children = defaultdict(list)
    for segment in {segments[0] for _, segments, _ in descendants}:
        branch = [
            (page_id, segments[1:], is_bad)
            for page_id, segments, is_bad in descendants
            if segments[0] == segment
        ]
        pooled_rate = sum(is_bad for *_, is_bad in descendants) / len(descendants)
        variance = (
            pooled_rate
            * (1 - pooled_rate)
            * len(branch)
            * (1 - len(branch) / len(descendants))
        )
        residual = sum(is_bad for *_, is_bad in branch) - pooled_rate * len(branch)
        is_literal = len(branch) >= 3 and (
            len(branch) == len(descendants) or residual**2 >= 9 * variance > 0
        )
        children[segment if is_literal else "*"] += branch
    for child_segment, child_pages in children.items():
        yield from reference_templates(child_pages, f"{template}/{child_segment}")


def test_templates_match_reference_tree(spark):
    rng = Random(5)
    paths = [rng.choices("uvw", [12, 3, 1], k=rng.randint(1, 12)) for _ in range(900)]
    pages = [(n, path, "v" in path[1::4]) for n, path in enumerate(paths)]
    verdicts_df = run_url_filter(
        spark, [("/" + "/".join(path), is_bad) for _, path, is_bad in pages]
    )
    assert_same_rows(
        verdicts_df.select("page_id", "template"), reference_templates(pages)
    )
