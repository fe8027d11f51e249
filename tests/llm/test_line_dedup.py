"""Test SimHash against a reference majority vote, and line deduplication against brute-force pairwise comparison."""

import random
from itertools import combinations, product

import pytest
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    col,
    concat,
    lit,
    lower,
    make_valid_utf8,
    split,
    unhex,
)

from swipewatch.llm import line_dedup
from swipewatch.llm.line_dedup import (
    MAX_HAMMING_DISTANCE,
    are_similar,
    fingerprint_lines,
    normalise,
    remove_duplicate_lines,
)
from swipewatch.llm.rows import document_key
from swipewatch.llm.simhash import QUORUM
from swipewatch.sources.tables import literal_table
from tests.llm.support import (
    components,
    documents,
    edit_distance,
    random_text,
    replace_words,
    has_python_stage,
)

BLOCKS = list(product(range(3), range(2)))
SIDE_BITS = [range(30), range(32, 62)]


def compute_sketches(df):
    return {
        line.doc_order: line.sketch
        for line in fingerprint_lines(df.select(*document_key(), "text")).collect()
    }


def are_candidates(left, right):
    diff_bits = [a ^ b for a, b in zip(left.simhash, right.simhash, strict=True)]
    valid_blocks = (
        block
        for block_idx, block in enumerate(BLOCKS)
        if (left.quorate & right.quorate) >> block_idx & 1
    )
    share_block = any(
        not any(diff_bits[part] >> bit & 1 for bit in SIDE_BITS[side])
        for part, side in valid_blocks
    )
    return (share_block or not any(diff_bits)) and sum(
        map(int.bit_count, diff_bits)
    ) <= MAX_HAMMING_DISTANCE


def test_normalise_matches_regex_reference(spark):
    rng = random.Random(0)
    lines = [
        "".join(rng.choices("aZ09 _-.\t\rÉßя漢字٣²\u0301—😀`{/:", k=size % 40))
        for size in range(400)
    ]
    df = literal_table(spark, [(line,) for line in lines], "line string")
    words = array_remove(split(lower("line"), r"[^\p{LD}\p{M}]"), "")
    results = normalise(
        df.repartition(2).withColumn("expected", array_join(words, " ")), "line"
    ).collect()
    assert [row.line for row in results] == [row.expected for row in results]


def test_simhash_is_bitwise_majority_of_word_hashes(spark):
    texts = {size: random_text(size, size) for size in (1, 2, 3, 7, 10, 14, 3_000)}
    texts |= {
        size: " ".join(f"w{n}" for n in range(size))
        for size in (127, 128, 32_767, 32_768)
    }
    df = documents(spark, texts.items())
    word_hash = dict(
        df.selectExpr("explode(split(text, ' ')) as word")
        .selectExpr("word", "xxhash64(word)")
        .collect()
    )
    sketches = compute_sketches(df)
    for doc_id, text in texts.items():
        hashes = {word: word_hash[word] for word in text.split()}
        simhash, quorum_mask = [0, 0, 0], 0
        for block_idx, (part, side) in enumerate(BLOCKS):
            votes = {
                word: h
                for word, h in hashes.items()
                if (h >> 30 & part + 1).bit_count() % 2 == side
            }
            set_bits = (
                bit
                for bit in SIDE_BITS[side]
                if 2 * sum(h >> bit & 1 for h in votes.values()) > len(votes)
            )
            simhash[part] |= sum(1 << bit for bit in set_bits)
            quorum_mask |= (sum(len(word) > 3 for word in votes) >= QUORUM) << block_idx
        assert sketches[doc_id] == (len(text), simhash, quorum_mask)


def test_candidate_recall_with_one_changed_word(spark):
    min_hits = {10: 140, 20: 194, 50: 200, 200: 200}
    originals = {
        2 * (1_000 * size + n): random_text(1_000 * size + n, size)
        for size in min_hits
        for n in range(200)
    }
    edited = {
        i + 1: replace_words(text, i % 7, word=f"other{i}")
        for i, text in originals.items()
    }
    sketches = compute_sketches(documents(spark, (originals | edited).items()))
    for size, minimum in min_hits.items():
        assert (
            sum(
                are_candidates(sketches[i], sketches[i + 1])
                for i in originals
                if i // 2_000 == size
            )
            >= minimum
        )


def test_similarity_matches_reference_edit_distance(spark):
    rng = random.Random(0)
    pairs = [("a a a a a a", "a a a a a"), ("été", "été"), ("a", "b"), ("a b", "a b c")]
    for seed in range(300):
        words = random_text(seed, rng.randint(5, 20), ["a", "é", "ab"]).split()
        edited = list(words)
        for _ in range(rng.randint(1, 4)):
            pos = rng.randint(0, len(edited))
            edited[pos : pos + rng.randint(0, 1)] = rng.choices(
                words, k=rng.randint(0, 2)
            )
        pairs.append((" ".join(words), " ".join(edited)))
    df = literal_table(spark, pairs, "one string, other string").repartition(2)
    results = df.withColumn(
        "similar", are_similar(col("one"), col("other"), 0.8)
    ).collect()
    assert 50 < sum(row.similar for row in results) < 250
    for left, right, is_similar in results:
        assert is_similar == (
            5 * edit_distance(left, right) <= max(len(left), len(right))
        )


def test_deduplication_matches_brute_force(spark):
    base = random_text(0, 90)
    texts = [
        " ".join(reversed(base.split())),
        *(replace_words(base, n, word=f"w{n}") for n in range(14)),
        random_text(1, 90),
    ]
    texts += [
        random_text(2, 200),
        " ".join(random_text(2, 200).split()[:6] * 2) + " " + random_text(2, 200),
        random_text(3, 8),
        random_text(4, 8),
    ]
    df = documents(spark, enumerate(texts))

    def is_match(i, j):
        return 5 * edit_distance(texts[i], texts[j]) <= max(
            len(texts[i]), len(texts[j])
        )

    clusters = components(
        pair for pair in combinations(range(len(texts)), 2) if is_match(*pair)
    )
    duplicate_ids = {
        doc_id for cluster in clusters for doc_id in cluster if doc_id != min(cluster)
    }
    assert len(duplicate_ids) >= 10 and duplicate_ids.isdisjoint({0, 1, 15, 16, 18, 19})
    actual = dict(remove_duplicate_lines(df).select("doc_id", "text").collect())
    assert actual == {
        doc_id: "" if doc_id in duplicate_ids else text
        for doc_id, text in enumerate(texts)
    }


@pytest.mark.parametrize("percent", [80, 65])
def test_finds_all_similar_pairs(spark, percent):
    # Synthetic lines and edited copies. The number of edits is at or just above the allowed maximum.
    rng, texts = random.Random(percent), []
    for seed, size in enumerate([1, 4, 5, 6, 9, 10, 15, 24, 40, 75] * 3 + [150]):
        line = (random_text(seed, 60)[: size - 1] + "é").strip()
        n_edits = size * (100 - percent) // 100 + (seed % 4 == 3)
        texts.append(line)
        for indices in (
            rng.sample(range(size), n_edits),
            [n * size // n_edits for n in range(n_edits)],
            range(n_edits),
        ):
            template = rng.choice(["", "я", "{}漢", "\U00020000"])
            edited = "".join(
                template.format(char) if i in indices else char
                for i, char in enumerate(line)
            )
            texts.append(" ".join(edited.split()))

    def is_match(left, right):
        max_edits = max(len(left), len(right)) * (100 - percent) // 100
        return (
            abs(len(left) - len(right)) <= max_edits
            and edit_distance(left, right) <= max_edits
        )

    clusters = components(
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if is_match(texts[a], texts[b])
    )
    duplicate_ids = {
        doc_id for cluster in clusters for doc_id in cluster if doc_id != min(cluster)
    }
    deduped_df = remove_duplicate_lines(
        documents(spark, enumerate(texts)), percent / 100
    )
    assert {
        row.doc_id for row in deduped_df.collect() if row.n_removed_lines
    } == duplicate_ids and len(duplicate_ids) > 60


def test_handles_edge_case_rows(spark):
    long_text = random_text(5, 30_000)
    rows = [
        (1, "Hello, World!\n\n---\nÉté 1\nhello world\n"),
        (2, "HELLO  world\r\nété 2\n---"),
        (3, None),
        (4, ""),
    ]
    rows += [
        (5, long_text),
        (5, long_text),
        (6, replace_words(long_text, 5, 20_000)),
        (None, "été 1\nown"),
    ]
    rows += [(n, "hot") for n in range(7, 40)]
    deduped_df = remove_duplicate_lines(
        documents(spark, rows, "lines", "kept", "n_lines")
    )
    expected = [
        (1, "Hello, World!\n\n---\nÉté 1\n", 3, 1),
        (2, "---", 2, 2),
        (3, None, 0, 0),
        (4, "", 0, 0),
    ]
    expected += [
        (5, long_text, 1, 0),
        (6, "", 1, 1),
        (7, "hot", 1, 0),
        *((n, "", 1, 1) for n in range(8, 40)),
    ]
    sorted_df = deduped_df.filter("lines = 'extra' and kept = 'extra'").orderBy(
        asc_nulls_last("doc_id")
    )
    assert sorted_df.select(
        "doc_id", "text", "n_lines", "n_removed_lines"
    ).collect() == [*expected, (None, "own", 2, 1)]
    assert not has_python_stage(deduped_df)


def test_handles_invalid_utf8_and_recent_unicode_letters(spark):
    # The invalid bytes are synthetic. U+1E290 has been a letter since Unicode 14.
    invalid_text = concat("text", unhex(lit("ff")).cast("string"))
    df = documents(
        spark, [(1, "\U0001e290\nsame line"), (2, "own\nSame line")]
    ).withColumn("text", invalid_text)
    deduped_df = remove_duplicate_lines(df).select(
        "doc_id", make_valid_utf8("text"), "n_removed_lines"
    )
    assert sorted(deduped_df.collect()) == [
        (1, "\U0001e290\nsame line\ufffd", 0),
        (2, "own", 1),
    ]


def test_deletes_first_pass_temp_tables_before_exact_pass(spark, tmp_path, monkeypatch):
    table_counts = []

    def count_tables(clusters_df, *_):
        table_counts.append(len(list(tmp_path.glob("*/*/rows"))))
        return clusters_df

    monkeypatch.setattr(line_dedup, "_completed", count_tables)
    monkeypatch.setattr(
        "swipewatch.sources.storage.shared_folder", lambda _: str(tmp_path)
    )
    remove_duplicate_lines(
        documents(spark, [(1, random_text(1, 20)), (2, random_text(2, 20))])
    )
    assert table_counts == [2]


def test_handles_empty_input(spark):
    assert remove_duplicate_lines(documents(spark, [])).collect() == []
