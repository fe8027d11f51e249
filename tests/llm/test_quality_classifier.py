"""Test the byte CNN's chunking, gradients and accuracy on held-out labels."""

import numpy as np
import pytest

from swipewatch.llm.byte_cnn import (
    Network,
    chunk_spans,
    compute_gradients,
    predict_proba,
    init_network,
)
from swipewatch.llm.corpus import LABELS
from swipewatch.llm.quality_classifier import fit_classifier, with_quality
from swipewatch.llm.queries import score_quality
from swipewatch.sources.tables import literal_table
from tests.llm.support import documents, random_text


def test_chunks_cover_every_convolution_window():
    for length in (0, 1, 127, 128, 129, 248, 249, 10_001):
        starts, ends, _ = chunk_spans(np.array([length]))
        assert (starts[0], ends[-1]) == (0, length)
        assert (ends[:-1] - starts[1:] >= 8).all()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *(rng.normal(0, 0.3, weight.shape) for weight in init_network(rng))
    )
    chunks = rng.integers(256, size=(6, 128), dtype=np.uint8)
    labels = np.array([0, 1, 1])

    def log_loss(model):
        probabilities = predict_proba(model, chunks, np.full(3, 2))
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in compute_gradients(network, chunks, labels)._asdict().items():
        step = rng.normal(0, 1e-7, gradient.shape)
        loss_delta = log_loss(
            network._replace(**{name: getattr(network, name) + step})
        ) - log_loss(network)
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_edge_case_rows_are_scored_on_full_text(spark):
    rows = [
        (n, random_text(n, 60) if n % 2 else random_text(n, 60).replace(" ", "$$$ "))
        for n in range(40)
    ] + [(40, None)]
    labels_df = literal_table(
        spark, [(n, n % 2) for n in range(45)], "doc_id long, quality int"
    )
    network = fit_classifier(documents(spark, rows), labels_df, steps=60)
    refitted = fit_classifier(
        documents(spark, rows[::-1] * 2).repartition(5), labels_df, steps=60
    )
    assert all(map(np.array_equal, network, refitted))

    clean_prefix_text = random_text(0, 2_000) + random_text(1, 200_000).replace(
        " ", "$$$ "
    )
    edge_cases = [
        (1, None),
        (2, ""),
        (3, clean_prefix_text),
        (None, random_text(99, 80)),
        (4, random_text(99, 80)),
        (4, random_text(99, 80)),
    ]
    scored_rows = (
        with_quality(documents(spark, edge_cases, "score", "predicted"), network)
        .drop("text")
        .collect()
    )
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(edge_cases)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    assert (scores[1], scores[None]) == pytest.approx((scores[2], scores[4]), abs=1e-5)
    assert scores[3] < 0.3 < scores[4]


def test_keeps_all_documents_when_trained_without_labels(spark):
    network = fit_classifier(
        documents(spark, []), literal_table(spark, [], LABELS.schema)
    )
    assert with_quality(documents(spark, [(1, "text")]), network).select(
        "score", "predicted"
    ).first() == (0.5, 1)
    assert with_quality(documents(spark, []), network).collect() == []


def test_held_out_accuracy(spark, larger_dir):
    rows = (
        score_quality(spark, larger_dir)
        .filter("held_out")
        .join(LABELS.read(spark, larger_dir), "doc_id")
        .collect()
    )
    for quality, min_recall in ((0, 0.9), (1, 0.99)):
        assert (
            np.mean(
                [row.predicted == quality for row in rows if row.quality == quality]
            )
            > min_recall
        )
