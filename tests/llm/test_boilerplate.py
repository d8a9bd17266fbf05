"""Test line deduplication at its thresholds and against the reference SQL."""

import random
from collections import Counter, defaultdict
from dataclasses import replace
from importlib.resources import files

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    rows_to_arrow,
    make_document,
    documents,
    make_edge_case_rows,
    generate_text,
    no_broadcast_session,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_by_key
from tillsight.llm import queries
from tillsight.llm.boilerplate import BoilerplateSettings, strip_boilerplate

HALF_SHARE_SETTINGS = BoilerplateSettings(max_share=0.5)


@pytest.fixture(params=["lookup", "join"])
def half(request):
    return (
        HALF_SHARE_SETTINGS
        if request.param == "lookup"
        else replace(HALF_SHARE_SETTINGS, max_broadcast_lines=0)
    )


def reference_strip_boilerplate(rows, settings):
    """Yield `(doc_id, stripped text)` pairs, detecting boilerplate per site in pure Python."""
    sites, boilerplate_by_site = defaultdict(dict), {}
    for _, text, _, site, _ in rows:
        if text is not None:
            sites[site][text] = {line.strip(" \t\r") for line in text.split("\n")} - {
                ""
            }
    for site, pages in sites.items():
        counts = Counter(line for lines in pages.values() for line in lines)
        repeated = {
            line
            for line, n in counts.items()
            if n >= settings.min_pages and n / len(pages) > settings.max_share
        }
        original_line_counts = Counter()
        near_duplicate_lines = set()
        for lines in pages.values():
            total_chars, repeated_lengths = sum(map(len, lines)), [
                len(line) for line in lines & repeated
            ]
            repeated_prose_chars = sum(
                n for n in repeated_lengths if n >= settings.prose_chars
            )
            is_near_duplicate = (
                sum(repeated_lengths) > total_chars * settings.max_repeated
                or 2 * repeated_prose_chars > total_chars
            )
            (
                near_duplicate_lines if is_near_duplicate else original_line_counts
            ).update(lines)
        page_counts = original_line_counts + Counter(near_duplicate_lines)
        boilerplate_by_site[site] = {
            line for line in repeated if page_counts[line] >= settings.min_pages
        }
    for doc_id, text, _, site, _ in rows:
        lines = text.split("\n") if text else ()
        content_lines = [
            line
            for line in lines
            if line.strip(" \t\r") not in boilerplate_by_site[site]
        ]
        yield doc_id, text and "\n".join(content_lines)


def strip_site_pages(spark, sites, settings):
    pages = [(site, text) for site, texts in sites.items() for text in texts]
    docs = documents(
        spark,
        [make_document(i, text, source=site) for i, (site, text) in enumerate(pages)],
    )
    result = strip_boilerplate(add_conflicting_columns(docs), F.col("source"), settings)
    assert result.columns == add_conflicting_columns(docs).columns
    texts = collect_by_key(result.select("doc_id", "text"), "doc_id", "text")
    return {
        site: [texts[i] for i, page in enumerate(pages) if page[0] == site]
        for site in sites
    }


def test_removes_line_only_from_sites_where_it_exceeds_max_share(spark, half):
    unchanged = {
        "at the share": ["menu\na", "menu\nb", "menu\nc", "d", "e", "f"],
        "too few pages": ["menu\na", "menu\nb"],
        "copies count once": ["story\nmenu"] * 9 + ["other"],
        "repeats count once": ["menu\nmenu\nmenu", "a", "b"],
    }
    above_threshold = [
        "menu\na\n\nmenu",
        " menu\r\n\nb",
        "c\n\nMenu\nmenu\n",
        "d",
        None,
        None,
    ]
    sites = {**unchanged, "over": above_threshold, None: ["menu", "menu\na", "b\nmenu"]}
    assert strip_site_pages(spark, sites, half) == {
        **unchanged,
        "over": ["a\n", "\nb", "c\n\nMenu\n", "d", None, None],
        None: ["", "a", "b"],
    }


def test_handles_pages_with_many_shared_lines(spark, half):
    boilerplate = "\n".join(f"line {n}" for n in range(60_000))
    bodies = [c * 200_000 for c in "abc"]
    assert strip_site_pages(
        spark, {"s": [f"{boilerplate}\n{body}" for body in bodies]}, half
    ) == {"s": bodies}


def test_skewed_sites_and_duplicates_match_python_reference(spark, half):
    rng = random.Random(3)
    settings = replace(half, max_share=0.02)
    menus = [f" menu {n}\r" for n in range(60)]
    article = generate_text(rng, 40)

    def generate_page():
        lines = [
            article if rng.random() < 0.1 else generate_text(rng, 12),
            *rng.sample(menus, 2),
            "",
        ]
        return "\n".join(rng.sample(lines, len(lines)))

    hosts = rng.choices(["hot", "small", "menu 1", None], [20, 1, 2, 2], k=700)
    rows = make_edge_case_rows() + [
        make_document(100 + n, generate_page(), source=host)
        for n, host in enumerate(hosts)
    ]
    rows += [
        make_document(1000 + n, "much copied\nmenu 1\nhot", source="hot")
        for n in range(600)
    ]
    rows += [make_document(2000, "hot\nits own line", source="menu 1")]
    expected = Counter(reference_strip_boilerplate(rows, settings))
    assert expected[1000, "much copied\nhot"] and expected[2000, "hot\nits own line"]
    result = strip_boilerplate(
        documents(no_broadcast_session(spark), rows), F.col("source"), settings
    )
    assert Counter(map(tuple, result.select("doc_id", "text").collect())) == expected
    plan_has_join = "Join" in result._jdf.queryExecution().optimizedPlan().toString()
    assert plan_has_join == (settings.max_broadcast_lines == 0)


@pytest.mark.parametrize(("n_others", "line_words"), [(0, 50), (47, 50), (47, 5)])
def test_near_duplicates_keep_article_regardless_of_site_share(
    spark, n_others, line_words
):
    rng = random.Random(2)
    article = "\n".join(
        generate_text(rng, line_words) for _ in range(250 // line_words)
    )
    bodies = [f"{article}\nUpdated {n}" for n in range(3)]
    bodies += [generate_text(rng, 40) for _ in range(n_others)]
    footer = "\nBack to the top" if n_others else ""
    docs = documents(spark, [body + footer for body in bodies])
    result = strip_boilerplate(docs, F.col("source"))
    assert collect_by_key(result, "doc_id", "text") == dict(enumerate(bodies))


def test_removes_rare_footers_and_preserves_near_duplicates_and_clean_pages(spark):
    rng = random.Random(1)
    article = "\n".join(generate_text(rng, 20) for _ in range(5))
    bodies = [f"{article}\n{generate_text(rng, 30)}" for _ in range(80)]
    bodies += [
        f"{generate_text(rng, 20)}\nYes.\n{generate_text(rng, 20)}" for _ in range(4)
    ]
    bodies += [generate_text(rng, 30) for _ in range(1915)] + ["short"]
    footers = {n: "\nBack to the top" for n in range(0, 2000, 25)}
    footers |= {n: "\nPrint this page" for n in (*range(1, 1100, 100), 1999)}
    texts = [body + footers.get(n, "") for n, body in enumerate(bodies)]
    result = strip_boilerplate(
        documents(no_broadcast_session(spark), texts), F.col("source")
    )
    assert collect_by_key(result, "doc_id", "text") == dict(enumerate(bodies))


@pytest.mark.parametrize("data", ["sample", "odd and hot", "empty"])
def test_job_matches_reference_sql(spark, medium_data, tmp_path, data):
    skewed_rows = [
        make_document(100 + n, f"own {n}\nshared {n % 12}\nrare {n % 20}")
        for n in range(1200)
    ]
    tables = {
        "sample": pq.read_table(f"{medium_data}/documents.parquet"),
        "odd and hot": rows_to_arrow(make_edge_case_rows() + skewed_rows),
        "empty": rows_to_arrow([]),
    }
    pq.write_table(tables[data], tmp_path / "documents.parquet")
    with duckdb.connect() as conn:
        conn.read_parquet(f"{tmp_path}/documents.parquet").create_view("documents")
        query = (files("tillsight.llm") / "line_dedup.sql").read_text()
        expected = conn.sql(query).to_arrow_table().to_pylist()
    assert any(row["n_dropped"] for row in expected) or data == "empty"
    assert_same_rows(
        queries.line_dedup(no_broadcast_session(spark), str(tmp_path)), expected
    )
