"""Test text statistics against brute force, and learned rules against held-out labels."""

import random
import re
from collections import Counter

import numpy as np

from swipewatch.llm.corpus import LABELS, in_fold, sample_labelled_documents
from swipewatch.llm.quality_rules import (
    SIGNALS,
    Condition,
    DecisionList,
    apply_rules,
    fit_decision_list,
    learn_rules,
)
from swipewatch.llm.queries import QUALITY_HOLD_OUT, apply_quality_rules
from swipewatch.sources.tables import literal_table
from tests.llm.support import documents, random_text, has_python_stage


def expected_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
        not failed,
    )


def test_statistics_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \n\t\x0b",
        "a a a a a",
        "a a a a a a",
        "x\n \n \nx\nx \nx\r\nx",
    ]
    texts += ["😀 é\u00a0# <|>", random_text(1, 50_000)]
    texts += [
        "".join(rng.choices(["a ", "b ", "a\n", "# ", "\n"], k=rng.randint(1, 120)))
        for _ in range(60)
    ]
    texts += [
        f"v w x y z {random_text(2, n_filler_words)} v w x y z"
        for n_filler_words in (39, 40)
    ]
    rows = [*enumerate(texts), (None, texts[4]), (4, texts[4])]
    result_df = apply_rules(
        documents(spark, rows, "words", "N_WORDS", "kept"), DecisionList(())
    )
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    actual = Counter(
        map(tuple, result_df.select("doc_id", "words", *columns).collect())
    )
    assert actual == Counter(
        (doc_id, "extra", *expected_statistics(text)) for doc_id, text in rows
    )


def test_sequential_covering_learns_conjunction_despite_label_noise():
    rng = np.random.default_rng(0)
    examples = np.zeros(3000, [("bad", bool), *((signal, float) for signal in SIGNALS)])
    for signal in SIGNALS:
        examples[signal] = rng.random(len(examples))
    true_labels = (examples["capital_share"] > 0.6) & (
        examples["repeat_share"] <= 0.4
    ) | (examples["symbols_per_word"] > 0.9)
    examples["bad"] = true_labels ^ (rng.random(len(examples)) < 0.03)
    rules = fit_decision_list(examples[:2000], 2).rules
    matches = [
        np.all(
            [condition.holds(examples[condition.signal]) for condition in rule], axis=0
        )
        for rule in rules
    ]
    assert 2 <= len(rules) <= 5
    assert (np.any(matches, axis=0) == true_labels)[2000:].mean() > 0.97


def test_reports_first_matching_rule(spark):
    rules = DecisionList(
        (
            (Condition("capital_share", True, 0.5),),
            (Condition("symbols_per_word", True, 0.5),),
        )
    )
    texts = [
        random_text(1, 20),
        random_text(1, 20).replace(" ", "# "),
        random_text(1, 20).replace(" ", "# ").upper(),
    ]
    result_df = (
        apply_rules(documents(spark, enumerate(texts)), rules)
        .orderBy("doc_id")
        .select("kept", "rule")
    )
    assert result_df.collect() == [
        (True, None),
        (False, "symbols_per_word > 0.5"),
        (False, "capital_share > 0.5"),
    ]


def test_sample_size_is_capped_and_degenerate_inputs_yield_no_rules(spark):
    rows = [(None, 1), (1, None), (2, 7), *((n % 200, 1) for n in range(300))]
    labels_df = literal_table(spark, rows, "doc_id long, quality int")
    docs_df = documents(spark, ((n, "text") for n in range(200)))
    empty_df = documents(spark, [])
    assert sample_labelled_documents(docs_df, labels_df, 30).count() == 30
    assert learn_rules(docs_df, labels_df).rules == ()
    assert apply_rules(empty_df, learn_rules(empty_df, labels_df.limit(0))).isEmpty()


def test_learned_rules_agree_with_held_out_labels(spark, sample_dir):
    result_df = apply_quality_rules(spark, sample_dir)
    labels = dict(
        LABELS.read(spark, sample_dir, "doc_id", "quality")
        .filter(in_fold(*QUALITY_HOLD_OUT))
        .collect()
    )
    held_out = [
        row
        for row in result_df.collect()
        if row.doc_id in labels and not row.base_failed
    ]
    is_correct = [row.kept == labels[row.doc_id] for row in held_out]
    assert np.mean(is_correct) > 0.97
    assert not has_python_stage(result_df)
