"""URL filtering with allow/block rules and a domain blocklist, looked up in a single Bloom filter cascade.

Each URL has a few *lookup keys*: every parent domain combined with every path prefix that a rule could match. The
cascade is built over the keys of the whole corpus, so it is exact for them. Classification is then a single pass of
Spark SQL expressions with no join or shuffle, so skew (such as one host with a third of the corpus) adds no cost.
"""

import re
from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    exists,
    explode,
    flatten,
    inline,
    least,
    left,
    length,
    lit,
    regexp_extract,
    sequence,
    split,
    struct,
    transform,
    translate,
    when,
)

from swipewatch.llm.bloom_cascade import build_cascade
from swipewatch.llm.rows import restore_columns, stash_columns

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def _lower_ascii(value: Column) -> Column:
    return translate(value, ascii_uppercase, ascii_lowercase)


def _host_and_path() -> tuple[Column, Column]:
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return _lower_ascii(host).alias("host"), path.alias("path")


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a DataFrame from a small collection of ``verdict, host, path`` rules."""
    rule_structs = array(*(struct(*map(lit, rule)) for rule in rules))
    return spark.range(1).select(
        inline(
            rule_structs.cast(
                "array<struct<verdict: string, host: string, path: string>>"
            )
        )
    )


def find_domains_with_terms(pages: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return each distinct ``domain`` whose first label contains one of the terms as a whole, hyphen-separated word."""
    domain_pattern = (
        rf"(?:^|\.)((?:[^.]*-)?(?:{'|'.join(map(re.escape, terms))})(?:-[^.]*)?\..+)"
    )
    domains = pages.select(
        regexp_extract(_host_and_path()[0], domain_pattern, 1).alias("domain")
    )
    return domains.filter(col("domain") != "").distinct()


def _with_lookup_keys(
    urls: DataFrame, rules: DataFrame, domains: DataFrame
) -> DataFrame:
    """Add ``domain_keys`` and ``candidates``, the rules that would match the URL, as structs that sort by precedence."""
    hosts_and_path_sizes = rules.select("host", length("path").alias("size")).union(
        domains.select("host", lit(None))
    )
    max_labels, path_sizes = hosts_and_path_sizes.agg(
        F.max(F.size(split("host", r"\."))), collect_set("size")
    ).first()
    label_counts = sequence(
        lit(1), least(F.size(split("host", r"\.")), lit(max_labels or 1))
    )
    parent_domains = transform(
        label_counts,
        lambda count: call_function("substring_index", col("host"), lit("."), -count),
    )
    prefix_sizes = F.filter(
        lit(sorted(path_sizes)).cast("array<int>"), lambda size: size <= length("path")
    )

    def build_candidates(parent: Column, size: Column) -> Column:
        rule = concat(parent, left("path", size))
        precedence = length(rule).alias("size"), length(parent).alias("host_size")
        return transform(
            lit([ALLOW, BLOCK]),
            lambda verdict: struct(
                *precedence, verdict.alias("verdict"), rule.alias("rule")
            ),
        )

    candidates = transform(
        parent_domains,
        lambda parent: transform(
            prefix_sizes, lambda size: build_candidates(parent, size)
        ),
    )
    domain_keys = transform(parent_domains, _domain_key)
    return urls.withColumns(
        {"candidates": flatten(flatten(candidates)), "domain_keys": domain_keys}
    )


def _rule_key(rule: Column) -> Column:
    return concat_ws(" ", rule["verdict"], rule["rule"])


def _domain_key(domain: Column) -> Column:
    return concat(lit("domain "), domain)


def with_url_verdicts(
    pages: DataFrame, rules: DataFrame, blocked_domains: DataFrame
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the best matching ``rule``, and the resulting ``verdict``.

    A ``verdict, host, path`` rule matches its host and all subdomains by path prefix. The longest rule takes
    precedence, then the one with the longer host, then ``block``. If no rule matches, ``rule`` is null, and the URL
    is blocked if its host is a ``domain`` in ``blocked_domains`` or a subdomain of one, and allowed otherwise.

    The host is parsed after the first ``://`` and ASCII-lowercased; if the URL is null or has no ``://``, host and
    path are empty. Rules and domains that are null or have no host are ignored, as are rules with an unknown verdict
    or a non-empty path with no leading slash. Duplicate rows are preserved, and an empty input produces an empty output.
    """
    is_valid_rule = (
        col("verdict").isin(ALLOW, BLOCK)
        & (col("host") != "")
        & left("path", lit(1)).isin("", "/")
    )
    rules = rules.filter(is_valid_rule).select(
        "verdict", _lower_ascii(col("host")).alias("host"), "path"
    )
    domains = blocked_domains.filter(col("domain") != "").select(
        _lower_ascii(col("domain")).alias("host")
    )
    urls = _with_lookup_keys(stash_columns(pages, *_host_and_path()), rules, domains)

    rule_keys = rules.select(
        _rule_key(struct("verdict", concat("host", "path").alias("rule"))).alias("key")
    )
    corpus_keys = urls.select(
        explode(concat(transform("candidates", _rule_key), "domain_keys")).alias("key")
    )
    cascade = build_cascade(
        rule_keys.union(domains.select(_domain_key(col("host")))), corpus_keys
    )

    urls = urls.withColumn(
        "best",
        array_max(
            F.filter("candidates", lambda rule: cascade.contains(_rule_key(rule)))
        ),
    )
    domain_verdict = when(exists("domain_keys", cascade.contains), BLOCK).otherwise(
        ALLOW
    )
    return restore_columns(
        urls,
        "host",
        "path",
        rule="best.rule",
        verdict=coalesce("best.verdict", domain_verdict),
    )
