"""Test MinHash signatures against exact probability Jaccard, and duplicate classes against all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from swipewatch.llm.corpus import DOCUMENTS
from swipewatch.llm.near_dedup import (
    probability_jaccard,
    minhash_signatures,
    similarity_upper_bounds,
    spanning_links,
    with_duplicate_classes,
)
from swipewatch.llm.queries import find_near_duplicates
from tests.llm.support import components, documents, random_text, replace_words


def shingles(text, size=5):
    words = text.lower().split()
    return Counter(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def similarity(a, b):
    weight_pairs = Counter((a[shingle], b[shingle]) for shingle in a.keys() | b.keys())
    shared = ((x, y, count) for (x, y), count in weight_pairs.items() if x and y)
    return sum(
        count / sum(n * max(u / x, v / y) for (u, v), n in weight_pairs.items())
        for x, y, count in shared
    )


def expected_classes(rows):
    weights = {doc_id: shingles(text) for doc_id, text in rows}
    pairs = (
        (a, b)
        for a, b in combinations(weights, 2)
        if not weights[a].keys().isdisjoint(weights[b])
    )
    groups = components(
        (a, b) for a, b in pairs if similarity(weights[a], weights[b]) >= 0.8 - 1e-9
    )
    classes = {doc_id: doc_id for doc_id in weights} | {
        doc_id: min(group) for group in groups for doc_id in group
    }
    return sorted(
        (doc_id, class_id, doc_id == class_id) for doc_id, class_id in classes.items()
    )


def test_probability_jaccard_is_exact_and_minhash_approximates_it():
    rng = random.Random(0)

    def generate_texts():
        vocabularies = ([f"a{n}", f"b{n}", f"c{n}"] for n in range(300))
        return [
            " ".join(rng.choices(words, [6, 2, 1], k=rng.randint(1, 40)))
            for words in vocabularies
        ]

    left, right = generate_texts(), generate_texts()
    exact = np.array(
        [
            similarity(shingles(a, 2), shingles(b, 2))
            for a, b in zip(left, right, strict=True)
        ]
    )
    assert probability_jaccard(pa.array(left), pa.array(right), 2) == pytest.approx(
        exact
    )
    assert (
        similarity_upper_bounds(pa.array(left), pa.array(right), 2).diagonal() >= exact
    ).all()
    errors = (
        minhash_signatures(pa.array(left), 2) == minhash_signatures(pa.array(right), 2)
    ).mean(axis=1) - exact
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.04
    assert np.array_equal(
        minhash_signatures(pa.array(left[7:8]), 2)[0],
        minhash_signatures(pa.array(left), 2)[7],
    )


def test_spanning_links_connect_components_without_emitting_all_pairs():
    texts = [replace_words(random_text(n % 2, 300), n, 280 - n) for n in range(70)] + [
        random_text(9, 90)
    ]
    members = [
        (node, text, side)
        for node, text in enumerate(texts)
        for side in (False, True)
        if node or not side
    ]
    rows = [
        {"node": n, "component": n, "main": 0, "content": text, "is_outsider": side}
        for n, text, side in members
    ]
    links = [
        (link["one"], link["other"])
        for link in spanning_links(pa.Table.from_pylist(rows), 0.8, 5).to_pylist()
    ]
    duplicates = {
        (node, class_id)
        for node, class_id, is_kept in expected_classes(enumerate(texts))
        if not is_kept
    }
    assert {
        (node, min(group))
        for group in components(links)
        for node in group
        if node != min(group)
    } == duplicates
    assert len(links) == len(duplicates) > 60


def test_duplicate_classes_match_brute_force(spark):
    base = random_text(0, 120)
    prefix = random_text(1, 100)
    texts = [replace_words(base, *range(10, 10 + 20 * steps, 10)) for steps in range(5)]
    texts += [f"{prefix} {random_text(100 + n, 8 + n)}" for n in range(40)] + [
        replace_words(random_text(2, 300), n) for n in range(60)
    ]
    texts += [
        random_text(3, 44),
        random_text(3, 54),
        random_text(4, 44),
        random_text(4, 55),
        "two words",
        "Two  words",
        "two others",
    ]
    templated_texts = [
        f"{random_text(5, 200)} {random_text(200 + n, 30)}" for n in range(80)
    ]
    texts += templated_texts + [
        replace_words(text, 215) for text in templated_texts[60:]
    ]
    rows = list(enumerate(texts))
    classes_df = with_duplicate_classes(documents(spark, rows)).select(
        "doc_id", "class_id", "kept"
    )
    assert sorted(classes_df.collect()) == expected_classes(rows)


def test_handles_edge_case_rows(spark):
    long_text = random_text(5, 100_000)
    rows = [(1, None), (2, None), (3, ""), (4, " \n"), (5, long_text), (5, long_text)]
    rows += [(6, replace_words(long_text, 9)), (None, long_text), (None, "own")]
    rows += [
        (7, random_text(6, 200)),
        (7, random_text(6, 201)),
        (8, long_text[:5_000] + random_text(7, 5_000)),
    ]
    classes_df = with_duplicate_classes(
        documents(spark, rows, "first", "kept", "doc_hash")
    ).filter("first = 'extra'")
    expected = [(n, n, True) for n in (1, 2, 3, 4, 5, 7, 8, None)] + [
        (6, 5, False),
        (None, 5, False),
        (7, 7, False),
    ]
    assert Counter(
        map(tuple, classes_df.select("doc_id", "class_id", "kept").collect())
    ) == Counter(expected)


def test_empty_table(spark):
    assert with_duplicate_classes(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, tiny_dir):
    rows = DOCUMENTS.read(spark, tiny_dir, "doc_id", "text").collect()
    assert sorted(find_near_duplicates(spark, tiny_dir).collect()) == expected_classes(
        rows
    )
