"""Test that the Bloom cascade is exact over its key universe and verdicts follow the rules. All URLs are synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, expr

from swipewatch.llm.bloom_cascade import build_cascade
from swipewatch.llm.corpus import PAGES
from swipewatch.llm.queries import judge_urls
from swipewatch.llm.url_filter import build_rule_table, with_url_verdicts
from swipewatch.plain_sql import load_sql
from swipewatch.sources.tables import literal_table
from tests.llm.support import has_python_stage
from tests.support import (
    assert_same_rows,
    append_rows,
    executed_plan,
    load,
    run_duckdb_query,
)

EDGE_CASE_URLS = [None, "", "example.net/en/", "://", "http://a.net", "http://NET/"]
EDGE_CASE_URLS += ["x://a.Example.NET/en/?q", "x://É.org/fr/#/"]
EDGE_CASE_URLS += ["x://example.net/EN/", "x://badexample.net/en/", "x://a.net:80/"]
EDGE_CASE_URLS += ["x://a.net?u=y://org/fr/", "x://a.planet/"]
EDGE_CASE_URLS += [
    "x://free-bets.example.org/fr/",
    "x://m.free-bets.org/",
    "x://roads.org/",
]
EDGE_CASE_URLS += [f"x://{'a.' * 5_000}net/\n{'p' * 50_000}"]


def test_cascade_is_exact_and_enforces_size_limit(spark):
    universe_df = spark.range(60_000).selectExpr("id", "string(id) as key")
    cascade = build_cascade(universe_df.filter("id % 30 = 0"), universe_df)
    assert len(cascade.levels) > 2
    assert universe_df.filter(
        cascade.contains(col("key")) != expr("id % 30 = 0")
    ).isEmpty()
    with pytest.raises(ValueError, match="split it"):
        build_cascade(universe_df, universe_df, max_bytes=100)


def test_query_matches_sql_without_join_or_shuffle(spark, sample_dir, data_dir):
    append_rows(data_dir, PAGES, load(sample_dir, PAGES))
    append_rows(
        data_dir,
        PAGES,
        [
            {"page_id": -1 - index, "url": url}
            for index, url in enumerate(EDGE_CASE_URLS)
        ],
    )
    verdicts_df = judge_urls(spark, data_dir)
    assert_same_rows(
        verdicts_df,
        run_duckdb_query(
            data_dir, load_sql("judge_urls"), pages=PAGES.read(spark, data_dir)
        ),
    )
    assert (
        not has_python_stage(verdicts_df)
        and "Join" not in executed_plan(verdicts_df)
        and "Exchange" not in executed_plan(verdicts_df)
    )


def test_handles_rule_ties_duplicates_and_column_name_collisions(spark):
    rules = [
        ("allow", "A.org", "/"),
        ("block", "org", "/xy"),
        ("allow", "com", ""),
        ("block", "com", ""),
    ]
    rules += [("block", None, "/")]
    urls = [
        "x://a.org/xy",
        "x://a.org/xy",
        "x://b.com",
        "x://w.bad.org/",
        "x://notbad.org/",
    ]
    pages_df = literal_table(
        spark,
        [(url, "old", "extra") for url in urls],
        "url string, host string, best string",
    )
    domains_df = literal_table(
        spark, [("Bad.org",), ("bad.org",), (None,)], "domain string"
    )
    verdicts_df = with_url_verdicts(
        pages_df, build_rule_table(spark, rules), domains_df
    ).filter("best = 'extra'")
    expected = [("a.org", "a.org/", "allow")] * 2 + [
        ("b.com", "com", "block"),
        ("w.bad.org", None, "block"),
    ]
    actual = Counter(
        map(tuple, verdicts_df.select("host", "rule", "verdict").collect())
    )
    assert actual == Counter([*expected, ("notbad.org", None, "allow")])


def test_empty_tables(spark):
    pages_df = literal_table(spark, [("x://a.org/",)], "url string")
    domains_df = literal_table(spark, [], "domain string")
    assert (
        with_url_verdicts(pages_df, build_rule_table(spark, []), domains_df)
        .first()
        .verdict
        == "allow"
    )
    assert (
        with_url_verdicts(
            pages_df.limit(0),
            build_rule_table(spark, [("block", "org", "/")]),
            domains_df,
        ).collect()
        == []
    )
