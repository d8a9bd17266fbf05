"""Tests for URL rules and path templates. All URLs are synthetic."""

import math
import random
import re
from collections import defaultdict
from itertools import product
from statistics import median_low
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import frame, no_broadcast_session, add_conflicting_columns
from tests.support import collect_by_key, collect_records
from tillsight.llm import queries, urls

LONG_PATH = "/x" * 20_000

# Expected (host, path, matching rule) for each URL.
EXPECTED_URL_PARTS = {
    "https://A.Example.NET/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/"),
    "http://example.net/EN/1": ("example.net", "/EN/1", "net/"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/"),
    "http://example.net": ("example.net", "", None),
    "http://example.net?q=/en/": ("example.net", "", None),
    "http://net/#/en/": ("net", "/", "net/"),
    "http://planet/": ("planet", "/", None),
    "http://example.net:80/": ("example.net:80", "/", None),
    "x://É.example.com/de/a\nb://c": (
        "É.example.com",
        "/de/a\nb://c",
        "example.com/de/",
    ),
    "://w.org/fr/": ("w.org", "/fr/", "org/fr/"),
    "file:///fr/": ("", "/fr/", None),
    f"http://long.org{LONG_PATH}": ("long.org", LONG_PATH, None),
    "example.net/en/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


def make_pages_df(spark, labelled_urls):
    rows = [(page_id, *page) for page_id, page in enumerate(labelled_urls)]
    return add_conflicting_columns(
        frame(spark, rows, page_id="int64", url="string", label="bool")
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    pages = make_pages_df(spark, [(url, None) for url in EXPECTED_URL_PARTS])
    actual = collect_records(
        urls.classify_urls(pages.union(pages), F.col("label"), queries.URL_RULES)
    )
    assert len(actual) == 2 * len(EXPECTED_URL_PARTS)
    assert collect_by_key(actual, "page_id", "host", "path", "rule") == dict(
        enumerate(EXPECTED_URL_PARTS.values())
    )
    for row in actual:
        assert (row["verdict"] == "block") == (
            row["rule"] in ("net/", "example.com/de/")
        )


@pytest.fixture(scope="module")
def judged(spark):
    def make_section(pattern, n_unwanted, n_wanted):
        labels = [True] * n_unwanted + [False] * n_wanted
        return [
            (f"http://{pattern.format(n)}", label)
            for n, label in enumerate([*labels, None])
        ]

    slugs = [a + b + c for a in "abcdefghij" for b in "klmnopqrst" for c in "uvwxyz"]
    labelled_urls = [
        *make_section("shop/ads/{}.html", 20, 0),
        *make_section("shop/news/{}", 2, 18),
        *make_section("shop/help/{}", 3, 17),
        *make_section("shop/blog/{}", 2, 18),
        *make_section("other/ads/{}.html", 0, 20),
        *make_section("tiny/ads/{}.html", 3, 0),
        *(
            page
            for name in ("de", "en", "fr")
            for page in make_section(f"pool/{name}/win/{{}}", 6, 0)
        ),
        *[(f"http://pool/it/win/{n}", None) for n in range(9)],
        *[(f"http://wide/tag/{slug}/feed", slug != "aku" or None) for slug in slugs],
        *[(f"http://wide/tag/{slug}/about", False) for slug in slugs],
        *make_section("ruled/ok/{}", 30, 0),
        ("http://ids/f/123e4567-e89b-12d3-a456-426614174000", None),
        *[("http://hot/", True)] * 900,
    ]
    pages = make_pages_df(no_broadcast_session(spark), labelled_urls)
    classified = collect_records(
        urls.classify_urls(pages, F.col("label"), [urls.UrlRule("allow", "ruled")])
    )
    assert sorted(row["page_id"] for row in classified) == list(
        range(len(labelled_urls))
    )
    return {row["host"] + row["path"]: row for row in classified}


@pytest.mark.parametrize(
    ("page", "template", "n_unwanted", "n_labelled", "verdict"),
    [
        ("shop/ads/20.html", "/ads/*.html", 20, 20, "block"),
        ("shop/news/20", "/{blog|help|news}/*", 7, 60, "allow"),
        ("other/ads/20.html", "/ads/*.html", 0, 20, "allow"),
        ("tiny/ads/3.html", "/ads/*.html", 3, 3, "allow"),
        ("pool/en/win/6", "/{de|en|fr}/win/*", 18, 18, "block"),
        ("pool/it/win/6", "/it/win/*", 0, 0, "allow"),
        ("wide/tag/aku/feed", "/tag/*/feed", 599, 599, "block"),
        ("wide/tag/aku/about", "/tag/*/about", 0, 600, "allow"),
        ("ruled/ok/30", "/ok/*", 30, 31, "allow"),
        ("ids/f/123e4567-e89b-12d3-a456-426614174000", "/*/*", 0, 0, "allow"),
        ("hot/", "/", 900, 900, "block"),
    ],
)
def test_assigns_template_purity_and_verdict(
    judged, page, template, n_unwanted, n_labelled, verdict
):
    row = judged[page]
    assert (row["template"], row["verdict"]) == (template, verdict)
    assert row["purity"] == pytest.approx((n_unwanted + 0.8) / (n_labelled + 4))


def test_rare_segments_stay_literal_when_label_distribution_differs(spark):
    names = ["".join(letters) for letters in product("klmnopq", repeat=3)]
    # (host, section, page count, label, expected template)
    sections = [
        *(("big", name, 20, False, "/*/*") for name in names),
        ("big", "casino", 20, True, "/casino/*"),
        *(("even", name, 20, i % 2 == 0, f"/{name}/*") for i, name in enumerate(names)),
        ("farm", "news", 5000, False, "/news/*"),
        *(("farm", name, 6, True, "/*/*") for name in names),
        ("farm", "help", 6, False, "/help/*"),
        ("lone", "news", 5000, False, "/news/*"),
        ("lone", "casino", 20, True, "/casino/*"),
    ]
    labelled_urls, expected = [], []
    for host, name, n_pages, label, template in sections:
        labelled_urls += [(f"http://{host}/{name}/{n}", label) for n in range(n_pages)]
        expected += [(template, "block" if label else "allow")] * n_pages
    classified_df = urls.classify_urls(
        make_pages_df(no_broadcast_session(spark), labelled_urls), F.col("label")
    )
    assert collect_by_key(classified_df, "page_id", "template", "verdict") == dict(
        enumerate(expected)
    )


def test_blocks_unwanted_section_at_any_depth(spark):
    labelled_urls, expected = [], []
    for depth, (name, label) in product(
        (0, 4, 5, 10, 300), (("casino", True), ("news", False))
    ):
        prefix = "".join(f"/{'pqr'[level % 3]}" for level in range(depth))
        labelled_urls += [
            (f"http://at{depth}{prefix}/{name}/{n}", label) for n in range(30)
        ]
        expected += [(f"{prefix}/{name}/*", "block" if label else "allow")] * 30
    labelled_urls += [
        ("http://at300/p/q", False),
        ("http://at300/p/q/r/rare/x/y", False),
    ]
    expected += [("/p/q", "allow"), ("/p/q/r/*/*/*", "allow")]
    classified_df = urls.classify_urls(
        make_pages_df(spark, labelled_urls), F.col("label")
    )
    assert collect_by_key(classified_df, "page_id", "template", "verdict") == dict(
        enumerate(expected)
    )


def reference_branches(children, settings):
    """Map each child segment of a node to its template branch, given the page labels per segment."""
    known_labels = {
        name: [x for x in labels if x is not None] for name, labels in children.items()
    }
    testable = {
        name for name in children if len(known_labels[name]) >= settings.min_labelled
    }
    candidates = {
        name
        for name in children
        if name != "*" and len(children[name]) >= settings.min_pages
    }
    min_common_pages = settings.min_share * sum(map(len, children.values()))
    common = {name for name in candidates if len(children[name]) >= min_common_pages}

    def unwanted_rate(*names):
        return sum(sum(known_labels[name]) for name in names) / sum(
            len(known_labels[name]) for name in names
        )

    def differs_significantly(name, baseline_rate):
        n = len(known_labels[name]) + 2
        smoothed_rate = (sum(known_labels[name]) + 1) / n
        standard_error = math.sqrt(smoothed_rate * (1 - smoothed_rate) / n)
        return (
            abs(unwanted_rate(name) - baseline_rate)
            > settings.max_deviations * standard_error
        )

    rates = [unwanted_rate(name) for name in common & testable]
    similar = sorted(
        name
        for name in common & testable
        if not differs_significantly(name, median_low(rates))
    )
    branches = {name: name if name in common else "*" for name in children}
    if len(similar) > 1:
        branches |= dict.fromkeys(similar, "{" + "|".join(similar) + "}")
    for name in candidates & testable - common:
        is_pure = (
            reference_purity(known_labels[name], settings) >= settings.block_purity
        )
        differs_from_pool = differs_significantly(
            name, unwanted_rate(*children.keys() - common)
        )
        if differs_from_pool or (
            is_pure and differs_significantly(name, unwanted_rate(*children))
        ):
            branches[name] = name
    return branches


def reference_purity(labels, settings):
    known_labels = [label for label in labels if label is not None]
    prior = settings.prior_pages * settings.prior_purity
    return (sum(known_labels) + prior) / (len(known_labels) + settings.prior_pages)


def reference_tree(pages, settings, template=""):
    """Recursively compute the template and purity of each (page_id, segments, label) tuple."""
    leaf_labels = {}
    children = defaultdict(list)
    pages_by_branch = defaultdict(list)
    for page_id, segments, label in pages:
        if segments:
            children[segments[0]].append(label)
        else:
            leaf_labels[page_id] = label
    result = dict.fromkeys(
        leaf_labels, (template or "/", reference_purity(leaf_labels.values(), settings))
    )
    branches = reference_branches(children, settings)
    for page_id, segments, label in pages:
        if segments:
            pages_by_branch[branches[segments[0]]].append(
                (page_id, segments[1:], label)
            )
    for branch, branch_pages in pages_by_branch.items():
        result |= reference_tree(branch_pages, settings, f"{template}/{branch}")
    return result


def test_templates_match_recursive_reference_on_random_sites(spark):
    rng = random.Random(6)
    settings = urls.TemplateSettings(min_share=0.08)
    names = "news shop tag win p7 12 x y z".split()
    weights = (9, 9, 6, 4, 3, 3, 1, 1, 1)
    labelled_urls, sites = [], defaultdict(list)
    for page_id, host in enumerate(rng.choices("abcd", (300, 60, 10, 1), k=3000)):
        path = "/".join(rng.choices(names, weights, k=rng.randrange(6)))
        is_unwanted = rng.random() < (0.97 if re.search("win|^x", path) else 0.1)
        label = is_unwanted if rng.random() < 0.8 else None
        labelled_urls.append((f"http://{host}/{path}", label))
        sites[host].append(
            (page_id, re.findall("[^/]+", re.sub("[0-9]+", "*", path)), label)
        )
    expected = {
        n: result
        for site in sites.values()
        for n, result in reference_tree(site, settings).items()
    }
    assert any("|" in template for template, _ in expected.values())
    assert any(template.startswith("/x") for template, _ in expected.values())
    actual = collect_records(
        urls.classify_urls(
            make_pages_df(spark, labelled_urls), F.col("label"), settings=settings
        )
    )
    assert collect_by_key(actual, "page_id", "template", "purity") == expected
    blocked_ids = {row["page_id"] for row in actual if row["verdict"] == "block"}
    assert (
        blocked_ids
        == {n for n, (_, purity) in expected.items() if purity >= 0.8}
        != set()
    )


def test_handles_empty_input_and_rejects_invalid_rule_verdict(spark):
    assert urls.classify_urls(make_pages_df(spark, []), F.lit(None)).isEmpty()
    with pytest.raises(ValueError, match="maybe"):
        urls.classify_urls(
            make_pages_df(spark, []), F.lit(None), [urls.UrlRule("maybe", "org")]
        )


def test_job_applies_rules_to_every_page(spark, medium_data):
    url_by_page_id = collect_by_key(
        pq.read_table(f"{medium_data}/pages.parquet").to_pylist(), "page_id", "url"
    )
    actual = collect_records(queries.url_verdicts(spark, medium_data))
    assert sorted(row["page_id"] for row in actual) == sorted(url_by_page_id)
    for row in actual:
        _, host, path, *_ = urlsplit(url_by_page_id[row["page_id"]])
        matching_rules = {
            rule.host + rule.path: rule.verdict
            for rule in queries.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        }
        rule = max(matching_rules, key=len, default=None)
        verdict = matching_rules.get(rule, "block" if row["purity"] >= 0.8 else "allow")
        assert (row["host"], row["path"]) == (host, path)
        assert (row["rule"], row["verdict"]) == (rule, verdict)
