"""Test the distributed suffix sort and substring deduplication against brute force."""

import os
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from swipewatch.llm import substring_dedup, workspace
from swipewatch.llm.blocks import (
    BLOCK_BYTES_SETTING,
    BlockStore,
    compress_columns,
    rank_records,
    unpack,
)
from swipewatch.llm.corpus import DOCUMENTS
from swipewatch.llm.queries import deduplicate_strings
from swipewatch.llm.substring_dedup import remove_duplicate_substrings
from swipewatch.llm.suffix_array import rank_suffixes
from swipewatch.llm.workspace import Workspace
from swipewatch.sources.tables import literal_table
from tests.llm.support import documents, random_text, replace_words
from tests.support import executed_plan, settings, shuffled


def brute_force_dedup(rows, size=50):
    """Yield each row's ID, removed spans, remaining bytes and remaining text (complete characters only)."""
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - size + 1):
            first_doc_ids.setdefault(data[start : start + size], doc_id)
    for doc_id, data in rows:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - size + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[start : start + size]] < doc_id
            ):
                removal_mask[start : start + size] = b"x" * size
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        kept_text = "".join(
            data[slice(*run.span())].decode(errors="ignore")
            for run in re.finditer(b"[^x]+", removal_mask)
        )
        yield doc_id, tuple(
            run.span() for run in re.finditer(b"x+", removal_mask)
        ), kept_bytes, kept_text


def test_compressed_columns_round_trip():
    extremes = np.array([-(2**63), 2**63 - 1, -1, 0])
    columns = [
        extremes,
        np.sort(extremes),
        np.arange(70_000),
        np.empty(0, int),
        np.array([9, 0, 255], np.uint8),
    ]
    columns += [
        np.append(np.arange(100, dtype=np.uint32), np.uint32(3)),
        np.array([300, 2, 70_000], np.int32),
    ]
    assert all(map(np.array_equal, unpack(compress_columns(*columns)), columns))


@pytest.mark.parametrize("bits", [2, 25, 62])
def test_ranks_records_of_any_bit_width(bits):
    rng = np.random.default_rng(bits)
    records = rng.choice(rng.integers(2**bits, size=4), (500, 4))
    assert np.array_equal(
        rank_records(list(records.T))[0],
        np.unique(records, axis=0, return_inverse=True)[1],
    )


def test_suffix_ranks_match_sorted_order(spark):
    rng, depth = random.Random(0), 19
    strings = [
        bytes(rng.choices(b"\x00a\xff", [1, 12, 1], k=rng.randint(0, 150)))
        for _ in range(80)
    ]
    df = literal_table(
        spark, [(data, n) for n, data in enumerate(strings)], "data binary, number long"
    )
    with settings(spark, {BLOCK_BYTES_SETTING: "800"}), Workspace(spark) as ws:
        blocks = BlockStore(df, ws)
        rank_suffixes(blocks, depth)
        frames = [list(map(unpack, row.frames)) for row in blocks.table.collect()]
    windows = [
        [data[start : start + depth] for start in range(len(data) - depth + 1)]
        for data in strings
    ]
    rank_by_window = {
        window: rank for rank, window in enumerate(sorted(set().union(*windows)))
    }
    assert len(frames) > 5
    for (string_ids,), (ranks,) in frames:
        assert ranks.tolist() == [
            rank_by_window[window]
            for string_id in string_ids
            for window in windows[string_id]
        ]


def test_blocks_are_shuffled_only_once_across_iterations(spark):
    strings = [random.Random(n).randbytes(50_000) for n in range(12)]
    df = literal_table(
        spark, [(data, n) for n, data in enumerate(strings)], "data binary, number long"
    )
    with settings(spark, {BLOCK_BYTES_SETTING: "50000"}), Workspace(
        spark
    ) as ws, shuffled(spark) as shuffle_writes:
        blocks = BlockStore(df, ws)
        for _ in range(3):
            responses = blocks.consult(
                lambda frames: [(np.zeros(1), unpack(frames[0]))],
                lambda requests: {0: requests[0][0]},
            )
            blocks.advance(
                responses,
                lambda frames, get_response: [
                    compress_columns(get_response(0)),
                    frames[1],
                ],
                np.array([1]),
            )
        frames = [list(map(unpack, row.frames)) for row in blocks.table.collect()]
    assert sorted(
        (number[0], data.tobytes()) for (number,), (_, data) in frames
    ) == list(enumerate(strings, 3))
    assert 0 < shuffle_writes["bytes"] < 1.5 * blocks.size


def test_shards_preserve_partitioning_under_relative_path_and_are_cleaned_up(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "work_folder", lambda _: os.path.relpath(tmp_path))
    df = literal_table(spark, [(key,) for key in (None, None, 1, 2, 2, 3)], "key long")
    with Workspace(spark) as ws:
        counts_df = (
            ws.store_in_shards(df.repartition(3, "key"), 3, "key")
            .groupBy("key")
            .count()
        )
        assert dict(counts_df.collect()) == {None: 2, 1: 1, 2: 2, 3: 1}
        assert "Exchange" not in executed_plan(counts_df)
    assert not list(tmp_path.iterdir())
    assert not spark.catalog.listTables(pattern="swipewatch_*")


def test_edge_case_rows_match_brute_force(spark):
    passage = random_text(0, 60)
    long_text = random_text(1, 45_000)
    texts = [
        None,
        "",
        "short",
        passage,
        passage,
        f"<{passage[:49]}>",
        f"<{passage[5:55]}>",
    ]
    texts += [passage[:50] + passage[99:149]]
    texts += [
        "a" * 300,
        "a" * 50,
        "ab" * 90,
        "ba" * 26,
        "é" * 40 + "ä",
        "©" + "é" * 30 + "ö",
        random_text(2, 20) * 2,
    ]
    texts += [
        long_text,
        long_text[262_100:262_200],
        random_text(3, 30)[:30],
        random_text(3, 30)[30:60],
        random_text(3, 30),
    ]
    texts += [replace_words(long_text, 7, 44_000)]
    texts += [replace_words(passage, n, word=str(n)) for n in range(40)]
    rows = [
        *enumerate(texts),
        (3, passage),
        (4, passage),
        (None, passage),
        (-5, random_text(4, 30)),
        (-5, random_text(4, 40)),
    ]
    with settings(spark, {BLOCK_BYTES_SETTING: "100000"}):
        deduped = remove_duplicate_substrings(
            documents(spark, rows, "spans", "data", "n_bytes")
        ).collect()
    actual = (
        (
            row.doc_id,
            tuple(map(tuple, row.removed_spans)),
            bytes(row.kept_bytes),
            row.text or "",
        )
        for row in deduped
    )
    assert Counter(actual) == Counter(brute_force_dedup(rows))
    for row in deduped:
        assert (row.text is None) == (row.doc_id == 0)
        assert (row.n_bytes - row.n_removed, row.spans, row.data) == (
            len(row.kept_bytes),
            "extra",
            "extra",
        )


def test_near_duplicates_avoid_full_suffix_sort(spark, monkeypatch):
    original, sorted_bytes = random_text(6, 3_000), []
    rows = [
        (0, original),
        *((n, replace_words(original, 400 * n)) for n in range(1, 7)),
    ]

    def spy_rank_suffixes(blocks, depth):
        sorted_bytes.append(blocks.size)
        rank_suffixes(blocks, depth)

    monkeypatch.setattr(substring_dedup, "rank_suffixes", spy_rank_suffixes)
    deduped = remove_duplicate_substrings(documents(spark, rows)).collect()
    actual = (
        (
            row.doc_id,
            tuple(map(tuple, row.removed_spans)),
            bytes(row.kept_bytes),
            row.text,
        )
        for row in deduped
    )
    assert Counter(actual) == Counter(brute_force_dedup(rows))
    assert 0 < sum(sorted_bytes) < len(original) / 2


def test_anchor_width_is_sized_to_corpus(spark):
    size = 100_000
    rows = [(random.Random(n).randbytes(size), n, n, 0) for n in range(4)]
    chunks_df = literal_table(
        spark, rows, "piece binary, doc_order long, doc_hash long, offset long"
    )
    with Workspace(spark) as ws, shuffled(spark) as shuffle_writes:
        passages = substring_dedup._find_candidate_passages(
            BlockStore(chunks_df, ws), 50, substring_dedup._ANCHOR_CONFIGS[0]
        ).collect()
    assert sum(len(row.passage) for row in passages) < 0.01 * size * len(rows)
    # The shuffle holds the incompressible input bytes plus roughly one anchor per ten bytes.
    assert shuffle_writes["bytes"] < 1.3 * size * len(rows)


def test_anchor_hash_collisions_cause_no_false_removals(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_MAX_ANCHOR_BITS", 8)
    rows = [
        *((n, random_text(n, 80)) for n in range(8)),
        (8, replace_words(random_text(0, 80), 30)),
        (9, None),
        (10, ""),
    ]
    rows += [
        (None, random_text(1, 80)),
        (2, random_text(2, 80)),
        (3, random_text(4, 80)),
    ]
    deduped = remove_duplicate_substrings(documents(spark, rows)).collect()
    actual = (
        (
            row.doc_id,
            tuple(map(tuple, row.removed_spans)),
            bytes(row.kept_bytes),
            row.text or "",
        )
        for row in deduped
    )
    assert Counter(actual) == Counter(brute_force_dedup(rows))


def test_empty_table(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    expected = []
    for doc_id, spans, kept_bytes, _ in brute_force_dedup(
        DOCUMENTS.read(spark, sample_dir, "doc_id", "text").collect()
    ):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                n_removed + len(kept_bytes),
                n_removed,
                len(spans),
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert sorted(deduplicate_strings(spark, sample_dir).collect()) == sorted(expected)
