"""A small byte-level convolutional neural network for text classification.

Each text is split into overlapping chunks. A chunk passes through a byte embedding, a 1D convolution, global
max pooling and a hidden layer to produce a logit. The text's probability is the sigmoid of the mean logit
over its chunks, so the whole text contributes and the score is normalized for length.
"""

from typing import NamedTuple

import numpy as np

from swipewatch.llm.arrays import concat_ranges, start_offsets
from swipewatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

CHUNK_BYTES = 128
CHUNK_STRIDE = 120

_EMBEDDING = 6
_FILTER_BYTES = 5
_FILTERS = 32
_HIDDEN = 16
_CONV_POSITIONS = CHUNK_BYTES - _FILTER_BYTES + 1
# UTF-8 never uses this byte.
_PAD_BYTE = 0xFF
_CHUNK_BATCH_SIZE = 256
_TEXTS_PER_STEP, _CHUNKS_PER_TEXT = 48, 3


class Network(NamedTuple):
    """The model weights (about 3,000 parameters)."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def chunk_spans(
    lengths: np.ndarray, max_chunks: int | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end offsets of evenly spaced chunks in concatenated texts, and the chunk count per text.

    Chunks overlap and cover every byte unless ``max_chunks`` caps the count per text. An empty text has one chunk.
    """
    max_start = np.maximum(lengths - CHUNK_BYTES, 0)
    counts = (-(-max_start // CHUNK_STRIDE) + 1).clip(max=max_chunks)
    text_idx = np.repeat(np.arange(len(lengths)), counts)
    starts = (
        start_offsets(lengths)[text_idx]
        + concat_ranges(0, counts)
        * max_start[text_idx]
        // np.maximum(counts - 1, 1)[text_idx]
    )
    return starts, starts + np.minimum(lengths, CHUNK_BYTES)[text_idx], counts


def extract_chunks(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one row of bytes per span, padded to ``CHUNK_BYTES``."""
    padded = np.append(data, np.full(CHUNK_BYTES, _PAD_BYTE, np.uint8))
    chunks = np.lib.stride_tricks.sliding_window_view(padded, CHUNK_BYTES)[starts]
    chunks[np.arange(CHUNK_BYTES) >= (ends - starts)[:, None]] = _PAD_BYTE
    return chunks


def _windows(network: Network, chunks: np.ndarray) -> np.ndarray:
    """Return the convolution inputs, indexed by (position, weight, chunk), as a zero-copy strided view."""
    embedded = np.ascontiguousarray(
        network.embedding.take(chunks.T, axis=0).transpose(0, 2, 1)
    )
    shape = _CONV_POSITIONS, _FILTER_BYTES * _EMBEDDING, len(chunks)
    return np.lib.stride_tricks.as_strided(embedded, shape, embedded.strides)


def _forward_head(
    network: Network, pooled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hidden activations and the logit of each chunk."""
    hidden = np.tanh(pooled @ network.hidden + network.hidden_bias)
    return hidden, hidden @ network.output + network.output_bias


def _conv_max_pool(network: Network, chunks: np.ndarray) -> np.ndarray:
    """Apply the convolution and global max pooling. The result is indexed by (chunk, filter)."""
    pooled = np.full((_FILTERS, len(chunks)), -np.inf, network.filters.dtype)
    for window in _windows(network, chunks):
        np.maximum(pooled, network.filters @ window, out=pooled)
    return pooled.T


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def predict_proba(
    network: Network, chunks: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return each text's probability of label 1, where text ``i`` has ``counts[i]`` consecutive chunks."""
    batches = np.split(chunks, range(_CHUNK_BATCH_SIZE, len(chunks), _CHUNK_BATCH_SIZE))
    logits = np.concatenate(
        [_forward_head(network, _conv_max_pool(network, batch))[1] for batch in batches]
    )
    return _sigmoid(
        np.add.reduceat(logits.astype(float), start_offsets(counts)) / counts
    )


def compute_gradients(
    network: Network, chunks: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute gradients of the mean cross-entropy loss. All texts must have the same number of consecutive chunks."""
    windows = _windows(network, chunks)
    activations = network.filters @ windows
    pooled = activations.max(axis=0)
    max_positions = (activations == pooled).argmax(axis=0).T
    hidden, logits = _forward_head(network, pooled.T)

    errors = _sigmoid(logits.reshape(len(labels), -1).mean(axis=1)) - labels
    grad_output = np.repeat(errors, len(chunks) // len(labels)).astype(
        hidden.dtype
    ) / len(chunks)
    grad_hidden = np.outer(grad_output, network.output) * (1 - hidden**2)
    grad_pooled = grad_hidden @ network.hidden.T

    # Max pooling backpropagates only through the window with each filter's maximum activation.
    window_bytes = chunks[
        np.arange(len(chunks))[:, None, None],
        max_positions[:, :, None] + np.arange(_FILTER_BYTES),
    ]
    inputs = network.embedding.take(window_bytes, axis=0).reshape(
        len(chunks), _FILTERS, -1
    )
    grad_inputs = (grad_pooled[:, :, None] * network.filters).reshape(-1, _EMBEDDING)
    return Network(
        embedding=np.column_stack(
            [np.bincount(window_bytes.ravel(), column, 256) for column in grad_inputs.T]
        ),
        filters=np.einsum("cf,cfw->fw", grad_pooled, inputs),
        hidden=pooled @ grad_hidden,
        hidden_bias=grad_hidden.sum(axis=0),
        output=grad_output @ hidden,
        output_bias=grad_output.sum(keepdims=True),
    )


def init_network(rng: np.random.Generator) -> Network:
    """Initialize random weights with a zero output layer, so every text starts at probability 0.5."""
    weights = (
        rng.normal(0, 0.3, (256, _EMBEDDING)),
        rng.normal(0, 0.3, (_FILTERS, _FILTER_BYTES * _EMBEDDING)),
        rng.normal(0, 0.1, (_FILTERS, _HIDDEN)),
        np.zeros(_HIDDEN),
        np.zeros(_HIDDEN),
        np.zeros(1),
    )
    return Network(*(weight.astype(np.float32) for weight in weights))


def train(
    chunks: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    num_steps: int,
    seed: int,
) -> Network:
    """Train with Adam and linear learning rate decay. Each mini-batch samples random chunks from random texts."""
    rng = np.random.default_rng(seed)
    network = init_network(rng)
    if not len(labels):
        return network
    chunk_offsets = start_offsets(counts)
    moments = [np.zeros((2, *weight.shape)) for weight in network]
    for step in range(1, num_steps + 1):
        text_idx = rng.integers(len(labels), size=_TEXTS_PER_STEP)
        chunk_text_idx = np.repeat(text_idx, _CHUNKS_PER_TEXT)
        grads = compute_gradients(
            network,
            chunks[
                chunk_offsets[chunk_text_idx] + rng.integers(counts[chunk_text_idx])
            ],
            labels[text_idx],
        )
        learning_rate = (
            0.02
            * (1 - step / (num_steps + 1))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weight, grad, (first_moment, second_moment) in zip(
            network, grads, moments, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weight -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
    return network
