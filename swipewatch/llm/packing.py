"""Concatenate-and-chunk sequence packing: concatenate all documents' tokens and split them into fixed-length sequences.

The first pass tokenizes each partition and stores every document with its partition-local offset. A prefix sum of the
per-partition token counts makes those offsets global, and the second pass splits at multiples of the sequence length.
No text or tokens are shuffled, and only the final sequence needs padding.
"""

import os
from collections.abc import Callable, Iterator
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    call_function,
    col,
    collect_list,
    greatest,
    inline,
    least,
    lit,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
)
from tokenizers import Tokenizer

from swipewatch.llm.arrays import to_binary_array, to_list_array, iter_slices
from swipewatch.llm.workspace import Workspace
from swipewatch.session import register_pickle_by_value
from swipewatch.sources.tables import literal_table

register_pickle_by_value(__name__)

SEQUENCE_LENGTH = 2048
# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_SLICE_BYTES = 4 << 20
_MAX_CACHE_BYTES = 48 << 20
_ENCODE_BATCH_BYTES = 1 << 16

# Latin-1 letters and common trailing punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = ".,;:!?#$%&*"
_PROBE_TEXT = f" It's 12  o'clock,\tsaid\nÉmile .\r\n\x0b\u0301x\x0c's 漢字 {_LETTERS}{_PUNCTUATION} {' Go'.join(_PUNCTUATION)}"


def _normalise_words(words: pa.Array) -> pa.Array:
    """Lowercase each word made of letters and trailing punctuation, and insert a space before the punctuation."""
    letters = pc.utf8_rtrim(words, _PUNCTUATION)
    punctuation = pc.utf8_ltrim(words, _LETTERS)
    is_simple = pc.equal(
        pc.add(pc.binary_length(letters), pc.binary_length(punctuation)),
        pc.binary_length(words),
    )
    return pc.if_else(
        is_simple,
        pc.binary_join_element_wise(pc.utf8_lower(letters), punctuation, " "),
        words,
    )


def _encode_by_word(
    texts: pa.Array, encode_distinct: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    words = word_lists.flatten().dictionary_encode()
    ids_per_word = encode_distinct(words.dictionary).take(words.indices)
    return pa.ListArray.from_arrays(
        ids_per_word.offsets.take(word_lists.offsets), ids_per_word.values
    )


class CachingEncoder:
    """A tokenizer wrapper with a size-bounded cache of token ids per word.

    Caching is many times faster, but only correct for tokenizers that ignore case, drop whitespace and split words
    from punctuation. Other tokenizers are detected with a probe text and fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join([_PROBE_TEXT, *added_tokens])
        probe_words = pc.ascii_split_whitespace(
            _normalise_words(pa.array(probe.split()))
        ).flatten()
        self._goes_by_word = (
            self._encode_each(probe_words).flatten()
            == self._encode_each(pa.array([probe])).flatten()
        )
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encoded = [pa.array([], pa.list_(pa.uint32()))]
        for batch in iter_slices(texts, _ENCODE_BATCH_BYTES):
            ids = [
                enc.ids
                for enc in self._tokenizer.encode_batch_fast(
                    batch.to_pylist(), add_special_tokens=False
                )
            ]
            encoded.append(
                to_list_array(
                    np.fromiter(chain.from_iterable(ids), ID_TYPE),
                    np.fromiter(map(len, ids), int),
                )
            )
        return pa.concat_arrays(encoded)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        self._words = pa.concat_arrays([self._words, cache_misses])
        self._ids = pa.concat_arrays([self._ids, self._encode_each(cache_misses)])
        return self._ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as token ids, without adding special tokens."""
        if not self._goes_by_word:
            return self._encode_each(texts)
        return _encode_by_word(
            texts,
            lambda words: _encode_by_word(_normalise_words(words), self._encode_words),
        )


def _tokenize(documents: DataFrame, definition: str, end_id: int) -> DataFrame:
    """Return ``doc_id, ids, doc_tokens, part, part_offset``: each document's token ids and partition-local offset."""
    # A broadcast value lives as long as the Python worker, so the encoder's cache is reused across its tasks.
    worker_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if "encoder" not in worker_state.value:
            worker_state.value["encoder"] = CachingEncoder(
                worker_state.value["definition"]
            )
        token_offset = 0
        for batch in batches:
            row_offset = 0
            for texts in iter_slices(batch["text"], _SLICE_BYTES, len(batch)):
                encoded = worker_state.value["encoder"].encode(texts)
                offsets = encoded.offsets.to_numpy().astype(np.int64)
                counts = np.diff(offsets) + 1
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].slice(row_offset, len(texts)),
                        "ids": to_binary_array(
                            np.insert(encoded.values.to_numpy(), offsets[1:], end_id),
                            counts,
                        ),
                        "doc_tokens": counts,
                        "part": np.full(len(texts), TaskContext.get().partitionId()),
                        "part_offset": token_offset + counts.cumsum() - counts,
                    }
                )
                row_offset = row_offset + len(texts)
                token_offset = token_offset + counts.sum()

    texts = documents.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenize,
        "doc_id long, ids binary, doc_tokens long, part long, part_offset long",
    )


def _partition_offsets(tokenized: DataFrame) -> DataFrame:
    """Return one ``part, part_start`` row per partition, with the total token count of all preceding partitions."""
    totals = sorted(
        tokenized.groupBy("part").agg(F.sum("doc_tokens").alias("tokens")).collect()
    )
    starts = accumulate((row.tokens for row in totals), initial=0)
    rows = [(row.part, start) for row, start in zip(totals, starts, strict=False)]
    return literal_table(tokenized.sparkSession, rows, "part long, part_start long")


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Pack documents into sequences, returning one row per document segment with its token ``ids`` as bytes.

    The other columns are ``doc_id``, ``start`` (the segment's token offset in the document), ``length``,
    ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence. Each document ends with ``end_id``, so a
    null or empty text yields only that token, and a long one spans as many sequences as needed.

    Documents are packed in partition order; sort or shuffle them first to control the order.
    Every row is packed, including duplicates and rows with a null id. Other columns are ignored, and empty
    input produces no segments.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenized = Workspace(documents.sparkSession).keep(
        _tokenize(documents, definition, end_id)
    )
    with_offsets = tokenized.join(broadcast(_partition_offsets(tokenized)), "part")
    doc_start = col("part_start") + col("part_offset")
    doc_end = doc_start + col("doc_tokens")

    def build_segment(sequence_id: Column) -> Column:
        start = greatest(doc_start, sequence_id * length)
        end = least(doc_end, (sequence_id + 1) * length)
        byte_offset, n_bytes = (
            (tokens * ID_TYPE.itemsize).cast("int")
            for tokens in (start - doc_start, end - start)
        )
        return struct(
            (start - doc_start).alias("start"),
            (end - start).alias("length"),
            substring("ids", byte_offset + 1, n_bytes).alias("ids"),
            "doc_tokens",
            sequence_id.alias("sequence_id"),
            (start % length).alias("offset"),
        )

    sequence_ids = sequence(
        *(call_function("div", pos, lit(length)) for pos in (doc_start, doc_end - 1))
    )
    return with_offsets.select("doc_id", inline(transform(sequence_ids, build_segment)))


def assemble_sequences(
    segments: DataFrame, pad_id: int, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return ``sequence_id, ids, boundaries``: each sequence padded to ``length``, with its document boundaries."""
    segment = struct(
        struct("offset", "length", "doc_id", "start").alias("boundary"),
        F.hex("ids").alias("digits"),
    )
    sequences = segments.groupBy("sequence_id").agg(
        sort_array(collect_list(segment)).alias("pieces")
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    ids = rpad(
        unhex(array_join("pieces.digits", "")), length * ID_TYPE.itemsize, padding
    )
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("pieces.boundary").alias("boundaries")
    )
