"""Test leak detection against brute-force alignment. The benchmark items and their edited copies are synthetic."""

import random

import pyarrow as pa
import pytest

from swipewatch.llm import decontamination
from swipewatch.llm.corpus import BENCHMARK, DOCUMENTS
from swipewatch.llm.decontamination import PassageIndex, with_leaks
from swipewatch.llm.line_dedup import remove_duplicate_lines
from swipewatch.llm.queries import find_benchmark_leaks
from swipewatch.sources.tables import literal_table
from tests.llm.support import documents, edit_distance, random_text


def apply_random_edits(text, n_edits, rng):
    operations = rng.choice([["insert"], ["delete"], ["insert", "delete", "replace"]])
    for operation in rng.choices(operations, k=n_edits):
        pos = rng.randrange(len(text))
        text = (
            text[:pos]
            + ("" if operation == "delete" else "é")
            + text[pos + (operation != "insert") :]
        )
    return text


@pytest.mark.parametrize("edit_share", [0, 0.1, 0.25])
def test_passage_search_matches_brute_force(edit_share, monkeypatch):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 500)
    rng = random.Random(1)
    passages = [
        random_text(size, 40).replace(" ", "_")[:size]
        for size in (16, 20, 31, 50, 80, 120)
    ] + ["ab" * 20]
    texts = []
    for i, passage in enumerate(passages * 14):
        edited = apply_random_edits(
            passage, int(len(passage) * edit_share) + rng.randint(0, 2), rng
        )
        prefix, suffix = (
            random_text(i + offset, rng.choice([0, 6])).replace(" ", "_")
            for offset in (1000, 2000)
        )
        texts += (
            [prefix + edited + suffix]
            if i % 5
            else [edited[: len(edited) // 2], edited[len(edited) // 2 :]]
        )
    expected = {
        (text_idx, passage_idx): distance
        for text_idx, text in enumerate(texts)
        for passage_idx, passage in enumerate(passages)
        if (distance := edit_distance(passage, text, anywhere=True))
        <= len(passage) * edit_share + 1e-9
    }
    actual = {}
    matches = PassageIndex(passages, edit_share).search(pa.array(texts))
    for text_idx, passage_idx, start, end, distance in zip(*matches, strict=True):
        assert (
            edit_distance(passages[passage_idx], texts[text_idx][start:end]) <= distance
        )
        actual[text_idx, passage_idx] = min(
            distance, actual.get((text_idx, passage_idx), distance)
        )
    assert actual == expected and len(expected) > 15


def test_excerpt_search_matches_brute_force(monkeypatch):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 100)
    rng = random.Random(2)
    passage = random_text(1, 40).replace(" ", "_")[:120]
    excerpts = [passage[pos : pos + 60] for pos in range(61)]
    texts = [
        apply_random_edits(excerpt, rng.randint(5, 8), rng) for excerpt in excerpts[::2]
    ]
    min_distances = [
        min(edit_distance(excerpt, text, anywhere=True) for excerpt in excerpts)
        for text in texts
    ]
    text_indices, *_, distances = PassageIndex([passage], 0.1, 60).search(
        pa.array(texts)
    )
    actual = {i: distances[text_indices == i].min() for i in text_indices}
    assert actual == {
        i: dist for i, dist in enumerate(min_distances) if dist <= 6
    } and 5 < len(actual) < len(texts)


def test_detects_excerpts_at_every_offset(spark):
    item, short_item = (
        random_text(size, 100).replace(" ", "_")[:size] for size in (250, 100)
    )
    texts = [
        f"### {item[pos : pos + size]} ###"
        for size in (60, 80, 140)
        for pos in range(len(item) - size + 1)
    ]
    texts.append(f"{short_item[:45]}{'é' * 10}{short_item[55:]}")
    benchmark_df = literal_table(spark, [(1, item), (2, short_item)], BENCHMARK.schema)
    result_df = with_leaks(
        documents(spark, enumerate([item[70:110], *texts])), benchmark_df
    )
    assert [row.doc_id for row in result_df.collect() if not row.contaminated] == [0]


def test_detects_item_after_line_deduplication(spark):
    lines = [random_text(seed, 40)[:80].strip() for seed in range(3)]
    deduped_df = remove_duplicate_lines(
        documents(spark, [(1, lines[1]), (2, "\n".join(lines))])
    )
    result_df = with_leaks(
        deduped_df, literal_table(spark, [(1, "\n".join(lines))], BENCHMARK.schema)
    )
    assert sorted(result_df.select("n_removed_lines", "contaminated").collect()) == [
        (0, True),
        (1, True),
    ]


def test_handles_edge_case_rows_and_multiple_blocks(spark):
    item = random_text(1, 15)
    long_item = random_text(2, 200)
    filler = random_text(3, 200_000)
    items = [
        (1, item),
        (1, item),
        (2, long_item),
        (None, item),
        (3, None),
        (4, " "),
        (5, "ba"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, f"é  {item.upper().replace(' ', ' \n')}!"),
        (4, f"{filler} {item}"),
        (5, filler),
    ]
    rows += [(None, f"#{long_item[310:495]}#"), (6, item), (6, item), (6, "clean")]
    benchmark_df = literal_table(spark, items, BENCHMARK.schema)
    results = with_leaks(
        documents(spark, rows, "leaks", "doc_hash"), benchmark_df, block_passages=10
    ).collect()
    leaks = {row.text: row.leaks for row in results if row.contaminated}
    assert len(results) == len(rows) and all(row.doc_hash == "extra" for row in results)
    assert [leak.item_id for leak in leaks.pop(rows[5][1])] == [2]
    spans = {
        rows[2][1]: (3, len(rows[2][1]) - 1),
        rows[3][1]: (len(filler) + 1, len(rows[3][1])),
        item: (0, len(item)),
    }
    assert leaks == {
        text: [(None, *span, 0), (1, *span, 0)] for text, span in spans.items()
    }


def test_handles_empty_inputs(spark):
    benchmark_df = literal_table(spark, [(1, random_text(1, 20))], BENCHMARK.schema)
    assert with_leaks(documents(spark, []), benchmark_df).collect() == []
    assert (
        with_leaks(documents(spark, [(1, random_text(1, 20))]), benchmark_df.limit(0))
        .first()
        .leaks
        == []
    )


def test_query_flags_all_exact_copies_and_only_overlapping_documents(spark, sample_dir):
    items = [row.text for row in BENCHMARK.read(spark, sample_dir).collect()]
    docs = DOCUMENTS.read(spark, sample_dir, "doc_id", "text").collect()
    flagged_ids = {
        row.doc_id
        for row in find_benchmark_leaks(spark, sample_dir).collect()
        if row.contaminated
    }
    exact_match_ids = {
        doc_id for doc_id, text in docs if any(item in text for item in items)
    }
    overlap_ids = {
        doc_id
        for doc_id, text in docs
        if any(item[:40] in text or item[-40:] in text for item in items)
    }
    assert set() < exact_match_ids <= flagged_ids <= overlap_ids
