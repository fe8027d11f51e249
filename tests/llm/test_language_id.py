"""Test language identification on held-out texts."""

import numpy as np
import pytest

from swipewatch.llm import language_id
from swipewatch.llm.corpus import DOCUMENTS
from swipewatch.llm.language_id import fit_language_filters, with_language
from swipewatch.llm.queries import identify_languages
from swipewatch.sources.tables import literal_table
from tests.llm.support import documents, random_text

# Ten synthetic languages with disjoint alphabets. The first has enough letters to mostly fill its small Bloom filter.
ALPHABETS = {
    f"l{n}": [chr(0x4E00 + 100 * n + offset) for offset in range(4 if n else 40)]
    for n in range(10)
}


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (lang, random_text(0, 3_000, alphabet)) for lang, alphabet in ALPHABETS.items()
    ]
    rows += [
        (None, "unlabelled"),
        ("l1", None),
        ("digits", "123"),
        ("l2", random_text(1, 20, ALPHABETS["l9"])),
    ]
    return fit_language_filters(
        literal_table(spark, rows, "lang string, text string"), slot_bits=14
    )


def test_handles_edge_case_rows_and_more_than_eight_languages(spark, filters):
    expected = {
        random_text(2, 30, alphabet): lang
        for lang, alphabet in ALPHABETS.items()
        if lang != "l0"
    }
    expected |= {
        None: "und",
        "": "und",
        "12 ? 😀\x00": "und",
        ALPHABETS["l9"][0] * 3: "l9",
    }
    expected[
        random_text(3, 5_000, ALPHABETS["l1"])
        + random_text(4, 100_000, ALPHABETS["l8"])
    ] = "l8"
    rows = [(None, text) for text in expected] * 2
    results = with_language(
        documents(spark, rows, "score", "found", "lang"), filters
    ).collect()
    assert len(results) == len(rows) and set(filters.languages) == set(ALPHABETS)
    for row in results:
        assert (row.lang_pred, row.found) == (expected[row.text], "extra")
        assert row.score == 0 if row.lang_pred == "und" else 0.8 < row.score <= 1


def test_score_corrects_for_false_positives_of_saturated_filter(spark, filters):
    mostly_unknown = f"{random_text(5, 2_000, [chr(0x430 + n) for n in range(30)])} {random_text(6, 500, ALPHABETS['l3'])}"
    row = with_language(documents(spark, [(1, mostly_unknown)]), filters).first()
    assert filters.error_rates.max() > 0.4
    assert (row.lang_pred, row.score) == ("l3", pytest.approx(0.2, abs=0.05))


@pytest.fixture
def rich_language(spark):
    # Synthetic text of random ideographs: nearly all of its 600,000 n-grams are distinct.
    text = "".join(map(chr, np.random.default_rng(0).integers(0x4E00, 0x9000, 300_000)))
    return literal_table(
        spark,
        [("rich", text), ("plain", random_text(0, 100))],
        "lang string, text string",
    )


def test_filters_are_sized_for_highest_ngram_cardinality(rich_language):
    assert fit_language_filters(rich_language).error_rates.max() <= 0.01


def test_raises_when_size_limit_would_saturate_filters(rich_language, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_FILTER_BYTES", 2 << 20)
    with pytest.raises(ValueError, match="too few"):
        fit_language_filters(rich_language)


def test_handles_empty_inputs(spark, filters):
    empty_filters = fit_language_filters(literal_table(spark, [], DOCUMENTS.schema))
    assert (
        with_language(documents(spark, [(1, "text")]), empty_filters).first().lang_pred
        == "und"
    )
    assert with_language(documents(spark, []), filters).collect() == []


def test_held_out_accuracy(spark, sample_dir):
    df = (
        identify_languages(spark, sample_dir)
        .filter("held_out")
        .join(DOCUMENTS.read(spark, sample_dir), "doc_id")
    )
    assert np.mean([row.lang == row.lang_pred for row in df.collect()]) > 0.96
