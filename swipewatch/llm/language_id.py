"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share their hash functions and are stored
slot by slot, one bit per language, so a few lookups return every language that contains an n-gram. A text is
assigned the language that matches most of its n-grams, after correcting for each filter's false-positive rate.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    shiftright,
)

from swipewatch.llm.arrays import (
    GOLDEN_GAMMA,
    lowercase_code_points,
    run_start_mask,
    iter_slices,
    start_offsets,
)
from swipewatch.llm.rows import restore_columns, stash_columns
from swipewatch.llm.workspace import Workspace
from swipewatch.session import register_pickle_by_value
from swipewatch.sources.tables import literal_table

register_pickle_by_value(__name__)

UNDETERMINED = "und"
MAX_FILTER_BYTES = 256 << 20

_GRAM_SIZES = (2, 4)
_NUM_PROBES = 2
_SLOT_BITS = range(21, 33)
# Target and maximum false-positive rates. Filters are sized for the target unless the memory limit prevents it.
_WANTED_ERROR_RATE, _WORST_ERROR_RATE = 0.01, 0.1
# Minimum frequency of an n-gram in a language, relative to the language where it is most frequent.
# Without this threshold, the foreign-language lines in any large corpus would put every n-gram into every filter.
_MIN_RELATIVE_FREQUENCY = 0.25
_WINDOW_CHARACTERS = 1 << 17
_COUNT_BATCH_SIZE = 1 << 23
_SPACE = ord(" ")
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class LanguageFilters:
    """Fitted filters: languages by descending corpus size, one mask row per eight languages, and false-positive rates."""

    languages: tuple[str, ...]
    masks: np.ndarray
    error_rates: np.ndarray


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of 32-bit n-gram hashes, with the index of the text each came from.

    Letters are lowercased, each run of non-letters collapses to one space, and each text starts and ends with a space.
    """
    code_points, lengths = lowercase_code_points(texts, " ")
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[start_offsets(lengths)] = True
    code_points = np.where(is_letter, code_points, _SPACE)[keep_mask]
    text_indices = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)[keep_mask]
    for start in range(0, len(code_points), _WINDOW_CHARACTERS):
        window = slice(start, start + _WINDOW_CHARACTERS + max(_GRAM_SIZES) - 1)
        window_chars = code_points[window]
        window_text_indices = text_indices[window]
        hashes = window_chars * GOLDEN_GAMMA
        for size in range(2, max(_GRAM_SIZES) + 1):
            hashes = (hashes[:-1] + window_chars[size - 1 :]) * GOLDEN_GAMMA
            if size in _GRAM_SIZES:
                is_valid = (
                    window_text_indices[: len(hashes)]
                    == window_text_indices[size - 1 :]
                )
                is_valid[_WINDOW_CHARACTERS:] = False
                yield (hashes >> 32).astype(np.uint32)[is_valid], window_text_indices[
                    size - 1 :
                ][is_valid]


def _batch_ngram_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield all n-gram hashes in batches large enough for pre-aggregation to be effective."""
    buffer, num_buffered = [], 0
    for chunk in iter_slices(texts, _WINDOW_CHARACTERS):
        for hashes, _ in _hash_ngrams(chunk):
            buffer.append(hashes)
            num_buffered += len(hashes)
            if num_buffered >= _COUNT_BATCH_SIZE:
                yield np.concatenate(buffer)
                buffer, num_buffered = [], 0
    if num_buffered:
        yield np.concatenate(buffer)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            for hashes in _batch_ngram_hashes(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                hashes.sort()
                run_starts = np.flatnonzero(run_start_mask(hashes))
                ngrams = hashes[run_starts].astype(np.int64)
                counts = np.diff(run_starts, append=len(hashes))
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "uses": counts,
                    }
                )


def _probe_slots(ngram_hashes: np.ndarray, slot_bits: int) -> list[np.ndarray]:
    """Return the n-grams' filter slot indices, one array per probe."""
    return [
        ngram_hashes * np.uint32(pow(0x9E3779B1, probe, 2**32)) >> 32 - slot_bits
        for probe in range(_NUM_PROBES)
    ]


def _build_filter_words(typical_ngrams: DataFrame, slot_bits: int) -> pa.Table:
    """Return ``language, word, bits`` for the non-zero 64-bit words of each language's filter."""

    @arrow_udf("array<long>")
    def probe_slots(ngram_hashes: pa.Array) -> pa.Array:
        slots = np.column_stack(
            _probe_slots(ngram_hashes.to_numpy().astype(np.uint32), slot_bits)
        ).astype(np.int64)
        return pa.FixedSizeListArray.from_arrays(slots.ravel(), _NUM_PROBES).cast(
            pa.list_(pa.int64())
        )

    slots = typical_ngrams.select(
        "language", explode(probe_slots("gram")).alias("slot")
    )
    slots_by_word = slots.groupBy("language", shiftright("slot", 6).alias("word"))
    return slots_by_word.agg(
        expr("bit_or(shiftleft(1L, int(slot % 64))) as bits")
    ).toArrow()


def _choose_slot_bits(max_ngrams: int, num_languages: int) -> int:
    """Choose the filter size, in slot bits, given the largest n-gram count of any language."""
    feasible_bits = [
        bits
        for bits in _SLOT_BITS
        if -(-num_languages // 8) << bits <= MAX_FILTER_BYTES
    ]
    error_rates = {
        bits: (1 - np.exp(-_NUM_PROBES * max_ngrams / 2**bits)) ** _NUM_PROBES
        for bits in feasible_bits
    }
    if min(error_rates.values(), default=1) > _WORST_ERROR_RATE:
        raise ValueError(
            f"{MAX_FILTER_BYTES} bytes are too few for {num_languages} languages of up to {max_ngrams} n-grams"
        )
    return next(
        (bits for bits in feasible_bits if error_rates[bits] <= _WANTED_ERROR_RATE),
        feasible_bits[-1],
    )


def fit_language_filters(
    documents: DataFrame, slot_bits: int | None = None
) -> LanguageFilters:
    """Fit the filters on n-gram counts from the full ``text`` of every document with a ``lang`` label.

    Each filter has ``2 ** slot_bits`` slots. By default, filters are sized for a 1% false-positive rate in the language
    with the most typical n-grams, and ``ValueError`` is raised if ``MAX_FILTER_BYTES`` cannot keep the rate within 10%.
    It is also raised if there are more languages than fit (1,024 by default). Texts without letters are ignored.
    """
    spark = documents.sparkSession
    max_languages = 8 * MAX_FILTER_BYTES >> (slot_bits or _SLOT_BITS[0])
    labelled = documents.select("lang", "text").dropna()
    with Workspace(spark) as workspace:
        partial_counts = labelled.mapInArrow(
            _count_ngrams, "lang string, gram long, uses long"
        )
        counts = workspace.store(
            partial_counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
        )
        totals = counts.groupBy("lang").agg(F.sum("uses").alias("total"))
        totals = totals.orderBy(desc("total"), "lang").take(max_languages + 1)
        if len(totals) > max_languages:
            raise ValueError(
                f"filters of {slot_bits} slot bits hold at most {max_languages} languages"
            )
        indexed_totals = [(index, *row) for index, row in enumerate(totals)]
        languages = literal_table(
            spark, indexed_totals, "language int, lang string, total long"
        )
        frequencies = counts.join(broadcast(languages), "lang")
        frequency = col("uses") / col("total")
        frequencies = frequencies.withColumn(
            "relative_use",
            frequency / F.max(frequency).over(Window.partitionBy("gram")),
        )
        typical_ngrams = frequencies.filter(
            col("relative_use") >= _MIN_RELATIVE_FREQUENCY
        )
        if slot_bits is None:
            max_ngrams = (
                typical_ngrams.groupBy("language")
                .count()
                .agg(F.max("count"))
                .first()[0]
            )
            slot_bits = _choose_slot_bits(max_ngrams or 0, len(totals))
        words = _build_filter_words(typical_ngrams, slot_bits)

    filters = np.zeros((len(totals), 2**slot_bits // 64), "<i8")
    filters[words["language"].to_numpy(), words["word"].to_numpy()] = words[
        "bits"
    ].to_numpy()
    masks = np.zeros((-(-len(totals) // 8), 2**slot_bits), np.uint8)
    fill_ratios = np.zeros(len(totals))
    for index, bits in enumerate(filters):
        is_set = np.unpackbits(bits.view(np.uint8), bitorder="little")
        masks[index // 8] |= is_set << index % 8
        fill_ratios[index] = is_set.mean()
    return LanguageFilters(
        tuple(row.lang for row in totals), masks, fill_ratios**_NUM_PROBES
    )


def _predict_languages(
    texts: pa.Array, masks: np.ndarray, error_rates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's language index and score. A text with no n-grams gets the index one past the last language."""
    histograms = np.zeros((len(masks), len(texts) * 256))
    for ngram_hashes, text_indices in _hash_ngrams(texts):
        slots = _probe_slots(ngram_hashes, masks.shape[1].bit_length() - 1)
        for histogram, mask_row in zip(histograms, masks, strict=True):
            match_bits = np.bitwise_and.reduce([mask_row.take(slot) for slot in slots])
            histogram += np.bincount(
                text_indices << 8 | match_bits, minlength=len(histogram)
            )
    histograms = histograms.reshape(len(masks), len(texts), 256)
    totals = histograms[0].sum(axis=1)
    hits = np.hstack(histograms @ _BITS_OF_BYTE)[:, : len(error_rates)]
    scores = (hits / np.maximum(totals, 1)[:, None] - error_rates) / np.maximum(
        1 - error_rates, 1e-9
    )
    return np.where(totals > 0, scores.argmax(axis=1), len(error_rates)), scores.max(
        axis=1
    ).clip(0, 1)


def with_language(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the estimated fraction of the text's n-grams that are typical of that language.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if no languages were fitted.
    Ties go to the language with the most training text. Each row is classified independently on its full ``text``,
    regardless of length, without a shuffle. Duplicate rows are preserved, and empty input gives empty output.
    """
    if not filters.languages:
        return documents.withColumns(
            {"lang_pred": lit(UNDETERMINED), "score": lit(0.0)}
        )
    broadcast_filters = documents.sparkSession.sparkContext.broadcast(
        (filters.masks, filters.error_rates)
    )
    labels = [*filters.languages, UNDETERMINED]

    @arrow_udf("language string, score double")
    def identify_languages(texts: pa.Array) -> pa.Array:
        predictions = (
            _predict_languages(chunk, *broadcast_filters.value)
            for chunk in iter_slices(texts, _WINDOW_CHARACTERS, 256)
        )
        indices, scores = map(np.concatenate, zip(*predictions, strict=True))
        return pa.StructArray.from_arrays(
            [pa.array(labels).take(indices), scores], ["language", "score"]
        )

    identified = stash_columns(documents, identify_languages("text").alias("found"))
    return restore_columns(identified, lang_pred="found.language", score="found.score")
