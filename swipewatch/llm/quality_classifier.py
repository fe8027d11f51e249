"""Quality classifier: a byte-level CNN, trained on a bounded sample and applied to each document's full text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from swipewatch.llm.arrays import to_binary_array, bytes_of, iter_slices
from swipewatch.llm.byte_cnn import (
    CHUNK_BYTES,
    Network,
    chunk_spans,
    extract_chunks,
    predict_proba,
    train,
)
from swipewatch.llm.corpus import sample_labelled_documents

KEEP_THRESHOLD = 0.3

_SLICE_BYTES = 2 << 20


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 8_000,
    chunks_per_row: int = 24,
    steps: int = 600,
    seed: int = 0,
) -> Network:
    """Train a network to predict the ``quality`` label from the text alone.

    The sample has at most ``max_rows`` documents, each contributing at most ``chunks_per_row`` evenly spaced
    chunks of its full text: 25 MB by default. Training does not depend on partitioning. If there are no usable
    labels, the network scores every text 0.5.
    """

    @arrow_udf("binary")
    def sample_chunks(texts: pa.Array) -> pa.Array:
        data, lengths = bytes_of(texts.fill_null(""))
        starts, ends, counts = chunk_spans(lengths, chunks_per_row)
        return to_binary_array(
            extract_chunks(data, starts, ends).ravel(), counts * CHUNK_BYTES
        )

    sample = sample_labelled_documents(documents, labels, max_rows).withColumn(
        "text", sample_chunks("text")
    )
    examples = sample.toArrow().sort_by("draw")
    data, lengths = bytes_of(examples["text"].combine_chunks())
    return train(
        data.reshape(-1, CHUNK_BYTES),
        lengths // CHUNK_BYTES,
        examples["quality"].to_numpy(),
        steps,
        seed,
    )


def with_quality(
    documents: DataFrame, network: Network, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, which is 1 if the score is at least ``threshold``.

    Each row is scored on its full ``text``, without truncation or a shuffle. Null is treated as empty, and an
    empty text is scored as one chunk of padding. Duplicate rows are preserved, and empty input gives empty output.
    """

    @arrow_udf("double")
    def score_quality(texts: pa.Array) -> pa.Array:
        scores = []
        for data, lengths in map(bytes_of, iter_slices(texts, _SLICE_BYTES)):
            starts, ends, counts = chunk_spans(lengths)
            scores.append(
                predict_proba(network, extract_chunks(data, starts, ends), counts)
            )
        return pa.array(np.concatenate(scores))

    scored = documents.withColumn("score", score_quality("text"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
