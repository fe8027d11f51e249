"""Test the exact edit-distance self-join of lines, which runs in batches (waves)."""

import random
import time

import pytest
from pyspark.sql.functions import levenshtein, lit

from swipewatch.llm import edit_join
from swipewatch.llm.workspace import Workspace
from swipewatch.sources.tables import literal_table
from tests.llm.support import random_text


def test_batches_are_bounded_and_materialize_only_edges(spark, monkeypatch):
    # Synthetic lines and edited copies. The shared prefix makes every pair a candidate.
    originals = [
        f"a common beginning {random_text(seed, 30)}"[:80] for seed in range(20)
    ]
    texts = [*originals, *(f"{line[:40]}漢{line[41:]}" for line in originals)]
    rows = [(node, node, text, 80, 16) for node, text in enumerate(texts)]
    cell_counts, stored_row_counts = [], []
    original_in_cells = edit_join._in_cells
    original_store = Workspace.store

    def spy_in_cells(tiled_df, cells_df, side, n_tasks):
        cell_counts.append(cells_df.count())
        return original_in_cells(tiled_df, cells_df, side, n_tasks)

    def spy_store(workspace, df):
        df = original_store(workspace, df)
        stored_row_counts.append(df.count())
        return df

    def is_match(longer, shorter, _):
        return levenshtein(longer["content"], shorter["content"]) <= longer["budget"]

    for name, value in {
        "_TILE_LINES": 20,
        "_TILES_PER_CELL": 1,
        "_CELLS_PER_CORE": 0,
    }.items():
        monkeypatch.setattr(edit_join, name, value)
    monkeypatch.setattr(edit_join, "_in_cells", spy_in_cells)
    monkeypatch.setattr(Workspace, "store", spy_store)
    with Workspace(spark) as workspace:
        lines_df = literal_table(
            spark,
            rows,
            "node long, component long, content string, length int, budget int",
        )
        edges = edit_join.find_matching_components(
            workspace.store(lines_df), is_match, workspace
        ).collect()
    assert sorted(edges) == [(node + 20, node) for node in range(20)]
    assert cell_counts == [2] * 4
    assert max(stored_row_counts) == len(texts)


def find_links(spark, texts):
    rows = [
        (node, node, text, len(text), len(text) // 5) for node, text in enumerate(texts)
    ]

    def is_match(longer, shorter, _):
        return levenshtein(longer["content"], shorter["content"]) <= longer["budget"]

    with Workspace(spark) as workspace:
        lines_df = literal_table(
            spark,
            rows,
            "node long, component long, content string, length int, budget int",
        )
        return sorted(
            edit_join.find_matching_components(
                workspace.store(lines_df), is_match, workspace
            ).collect()
        )


def test_batch_pushes_down_tile_filter_and_broadcasts_only_cells(
    spark, monkeypatch, capsys
):
    plans, original_in_cells = [], edit_join._in_cells

    def capture_plan(*args):
        lines_df = original_in_cells(*args)
        lines_df.explain("formatted")
        plans.append(capsys.readouterr().out)
        return lines_df

    monkeypatch.setattr(edit_join, "_in_cells", capture_plan)
    assert find_links(
        spark, ["one short line", "one short lane", "a quite different and longer line"]
    ) == [(1, 0)]
    assert plans and all(
        plan.count(") BroadcastExchange") == 1 and "LessThanOrEqual(tile" in plan
        for plan in plans
    )


def test_narrow_length_buckets_prune_tile_pairs_without_missing_edges(
    spark, monkeypatch
):
    # Each synthetic line is a prefix of the longer ones, so length alone determines which pairs match.
    lengths = range(56, 136, 4)
    texts = [random_text(0, 60)[:length] for length in lengths]
    expected = [
        (a, b)
        for a, length in enumerate(lengths)
        for b in range(a)
        if length - lengths[b] <= length // 5
    ]
    cell_counts = []
    original_in_cells = edit_join._in_cells

    def spy_in_cells(tiled_df, cells_df, side, _):
        cell_counts.append(cells_df.count())
        return original_in_cells(tiled_df, cells_df, side, 2)

    for name, value in {
        "_TILE_LINES": 1,
        "_LINES_PER_DIVISION": 1,
        "_CELLS_PER_CORE": 400,
    }.items():
        monkeypatch.setattr(edit_join, name, value)
    monkeypatch.setattr(edit_join, "_in_cells", spy_in_cells)
    assert find_links(spark, texts) == expected
    assert cell_counts == [len(expected) + len(texts)] * 2


def test_sparse_length_buckets_share_tiles_and_small_cells_share_a_batch(
    spark, monkeypatch
):
    # Each synthetic line is a prefix of the longer ones, so length alone determines which pairs match.
    lengths = range(90, 330, 6)
    texts = [random_text(0, 120)[:length] for length in lengths]
    expected = [
        (a, b)
        for a, length in enumerate(lengths)
        for b in range(a)
        if length - lengths[b] <= length // 5
    ]
    original_waves = edit_join._waves

    def assert_single_small_batch(*args):
        batches = list(original_waves(*args))
        assert len(batches) == 1 and len(batches[0]) <= 12
        return batches

    for name, value in {
        "_LINES_PER_DIVISION": 1,
        "_TILES_PER_CELL": 1,
        "_CELLS_PER_CORE": 0,
    }.items():
        monkeypatch.setattr(edit_join, name, value)
    monkeypatch.setattr(edit_join, "_waves", assert_single_small_batch)
    assert find_links(spark, texts) == expected


def verified_pairs(spark, texts, max_edit_percent=20):
    rows = [
        (node, node, text, len(text), len(text) * max_edit_percent // 100)
        for node, text in enumerate(texts)
    ]
    with Workspace(spark) as workspace:
        lines_df = literal_table(
            spark,
            rows,
            "node long, component long, content string, length int, budget int",
        )
        edges_df = edit_join.find_matching_components(
            workspace.store(lines_df), lambda *_: lit(True), workspace
        )
        return {tuple(sorted(edge)) for edge in edges_df.collect()}


def test_prunes_unrelated_long_lines_before_verification(spark):
    # Synthetic lines and one edited copy.
    texts = [random_text(seed, 400)[:2_000] for seed in range(20)]
    texts.append(
        "".join("#" if i % 5 == 0 else char for i, char in enumerate(texts[0]))
    )
    assert verified_pairs(spark, texts) == {(0, 20)}


@pytest.mark.parametrize(
    ("percent", "sizes"),
    [(20, [*range(1, 30), 80, 98, 180]), (45, [7, 40]), (70, [4, 12])],
)
def test_copies_at_max_edit_distance_are_candidates(spark, percent, sizes):
    # Synthetic lines and edited copies. Edits are random, evenly spaced, or clustered at either end.
    rng = random.Random(percent)
    texts = []
    expected = set()
    for size in sizes:
        line, n_edits = (
            rng.choices("abcdefghijklmnopqrstuvwxyz é漢\U00020000", k=size),
            size * percent // 100,
        )
        original_idx = len(texts)
        texts.append("".join(line))
        uniform, dense = [n * size // n_edits for n in range(n_edits)], [
            9 * n // 2 for n in range(n_edits)
        ]
        for indices in (
            rng.sample(range(size), n_edits),
            uniform,
            dense,
            [size - 1 - i for i in dense],
            range(n_edits),
        ):
            for templates in ([""], ["#"], ["#{}"], ["", "#", "#{}"]):
                edited = (
                    rng.choice(templates).format(char) if i in indices else char
                    for i, char in enumerate(line)
                )
                expected.add((original_idx, len(texts)))
                texts.append("".join(edited))
    assert expected <= verified_pairs(spark, texts, percent)


def test_ignores_shared_segment_when_following_text_differs(spark):
    # Synthetic lines. The first two share one segment; the last two also share the text that follows it.
    texts = ["a" * 18 + "0123456789" + "b" * 35, "c" * 18 + "0123456789" + "d" * 35]
    texts.append("e" * 18 + "0123456789" + "d" * 8 + "f" * 27)
    assert verified_pairs(spark, texts) == {(1, 2)}


def test_copies_are_candidates_for_any_edit_distribution_across_segments(spark):
    # Synthetic lines and edited copies. Each copy has exactly the maximum allowed number of edits.
    rng, texts, expected = random.Random(0), [], set()
    for size in range(10, 110):
        line, original_idx = rng.choices("abcdefghijklmnopqrstuvwxyz", k=size), len(
            texts
        )
        texts.append("".join(line))
        for templates in 8 * ([""], ["#"], ["#{}"], ["", "#{}"], ["", "#", "#{}"]):
            indices = rng.sample(range(size), size // 5)
            edited = (
                rng.choice(templates).format(char) if i in indices else char
                for i, char in enumerate(line)
            )
            expected.add((original_idx, len(texts)))
            texts.append("".join(edited))
    assert expected <= verified_pairs(spark, texts)


def test_completed_batch_plan_is_garbage_collected(spark, monkeypatch):
    plan_refs = []
    original_links_in_wave = edit_join._links_in_wave
    original_waves = edit_join._waves

    def run_slow_batch(*args):
        edges_df = original_links_in_wave(*args)
        if not plan_refs:
            # A plan that survives a full GC is promoted to the old generation, where minor GCs cannot free it.
            plan_refs.append(spark._jvm.java.lang.ref.WeakReference(edges_df._jdf))
            spark._jvm.System.gc()
        time.sleep(1.5)
        return edges_df

    monkeypatch.setattr(edit_join, "_links_in_wave", run_slow_batch)
    monkeypatch.setattr(
        edit_join, "_waves", lambda *args: 3 * list(original_waves(*args))
    )
    assert find_links(spark, ["one short line", "one short lane"]) == [(1, 0)]
    assert plan_refs[0].get() is None
