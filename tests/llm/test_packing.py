"""Test that packed sequences round-trip to exactly the tokenizer's token IDs."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from swipewatch.llm.corpus import DOCUMENTS
from swipewatch.llm.packing import (
    ID_TYPE,
    CachingEncoder,
    assemble_sequences,
    pack_documents,
)
from swipewatch.llm.queries import pack_sequences, tokenizer_path
from tests.llm.support import documents, random_text

EDGE_CASE_TEXTS = [
    "",
    " \n ",
    "It's ΟΔΟΣ İ e\u0301 \u0301x",
    "a\u00a0b\x1cc\x85d\x00",
    "12,5€ 漢字😀",
]
EDGE_CASE_TEXTS += ["x<|endoftext|>y", "z" * 3_000]


def encode_token_ids(texts, path=None):
    encodings = Tokenizer.from_file(path or tokenizer_path()).encode_batch(
        texts, add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_caching_encoder_matches_tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder = CachingEncoder(Tokenizer.from_file(path).to_str())
    rng = random.Random(0)
    fuzz_texts = [
        "".join(rng.choices("aJsÉßµªÿ'.,!&<1 \n\u030c\u0338İΣ", k=12))
        for _ in range(3_000)
    ]
    for texts in (
        fuzz_texts,
        EDGE_CASE_TEXTS,
        [random_text(0, 500), *EDGE_CASE_TEXTS],
        [random_text(1, 500)],
        [""],
    ):
        assert encoder.encode(
            pa.array(["skipped", *texts])[1:]
        ).to_pylist() == encode_token_ids(texts, path)


def test_edge_case_rows_round_trip(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, None, random_text(2, 20_000)]),
        (None, "no id"),
        (20, "twice"),
        (20, "twice"),
    ]
    segments_df = pack_documents(
        documents(spark, rows, "ids", "part"), tokenizer_path(), end_id=1, length=64
    )
    sequences = (
        assemble_sequences(segments_df, pad_id=7, length=64)
        .orderBy("sequence_id")
        .collect()
    )
    unpacked, total_tokens = [], 0
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, ID_TYPE).tolist()
        for offset, length, doc_id, start in sequence.boundaries:
            assert 64 * sequence.sequence_id + offset == total_tokens
            unpacked += [[doc_id]] if start == 0 else []
            unpacked[-1] += ids[offset : offset + length]
            total_tokens += length
        assert ids[offset + length :] == [7] * (-total_tokens % 64)
    expected = zip(
        rows, encode_token_ids([text or "" for _, text in rows]), strict=True
    )
    assert Counter(map(tuple, unpacked)) == Counter(
        (doc_id, *ids, 1) for (doc_id, _), ids in expected
    )


def test_empty_table(spark):
    assert (
        pack_documents(documents(spark, []), tokenizer_path(), end_id=1).collect() == []
    )


def test_query_segments_cover_documents_and_sequences_without_gaps_or_overlaps(
    spark, tiny_dir
):
    texts = dict(DOCUMENTS.read(spark, tiny_dir, "doc_id", "text").collect())
    ids_by_doc = {
        doc_id: np.array([*token_ids, 1], "<u4")
        for doc_id, token_ids in zip(
            texts, encode_token_ids(list(texts.values())), strict=True
        )
    }
    total_tokens, tokens_per_doc = 0, Counter()
    for segment in (
        pack_sequences(spark, tiny_dir).orderBy("sequence_id", "offset").collect()
    ):
        token_ids = ids_by_doc[segment.doc_id]
        assert (segment.sequence_id, segment.offset) == divmod(
            total_tokens, 2048
        ) and segment.offset + segment.length <= 2048
        assert (segment.start, segment.doc_tokens) == (
            tokens_per_doc[segment.doc_id],
            len(token_ids),
        )
        assert segment.ids_crc32 == zlib.crc32(
            token_ids[segment.start : segment.start + segment.length]
        )
        total_tokens += segment.length
        tokens_per_doc[segment.doc_id] += segment.length
    assert tokens_per_doc == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
