import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starstream.llm.differencing import pack_bins, partition
from starstream.llm.packing import PackingSettings, assemble_sequences, pack_documents
from starstream.llm.queries import packed_pieces
from starstream.llm.tokenizing import (
    BroadcastTokenizer,
    WordEncoder,
    default_tokenizer_file,
)
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_prose, read_texts

FRAGMENTS = [
    *"    \n\t\x1c\x85    　'.7é€猫🙂",
    *("s", "ll", "the", "ing", "<|endoftext|>"),
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_file())


def expected_token_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def group_contiguous_pieces(rows, key_col, offset_col):
    """Group pieces by ``key_col`` in offset order, asserting each group is contiguous from zero."""
    pieces = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[offset_col]):
        assert row[offset_col] == sum(piece.length for piece in pieces[row[key_col]])
        pieces[row[key_col]].append(row)
    return pieces


@pytest.mark.parametrize("memory_bytes", [1000, 10**9])
def test_per_word_encoding_matches_full_text_encoding(
    tokenizer, monkeypatch, memory_bytes
):
    monkeypatch.setattr("starstream.llm.tokenizing._REMEMBERED_BYTES", memory_bytes)
    rng = random.Random(0)
    encoder = WordEncoder(tokenizer.to_str())
    for batch_size in (1500, 0, 1, 1500):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 25)))
            for _ in range(batch_size)
        ]
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        for text, start, end in zip(texts, offsets, offsets[1:]):
            assert [*ids[start:end], 1] == expected_token_ids(tokenizer, text)


def test_rejects_tokenizer_incompatible_with_per_word_encoding(spark):
    with pytest.raises(ValueError):
        BroadcastTokenizer(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_differencing_matches_known_partitions():
    assert [total for total, _ in partition([8, 7, 6, 5, 4], 2)] == [14, 16]
    assert [total for total, _ in partition([8, 7, 6, 5, 4], 3)] == [8, 11, 11]


def test_bin_count_increases_until_all_items_fit():
    assert [len(pack_bins([8, 7, 6, 5, 4], capacity)) for capacity in (16, 15, 10)] == [
        2,
        3,
        4,
    ]
    assert len(pack_bins([6] * 10, 10)) == 10
    assert pack_bins([6] * 10, 10, slack=0.5) is None
    assert pack_bins([], 10) == []


def test_pieces_reconstruct_documents_and_sequences(spark, tokenizer):
    settings = PackingSettings(capacity=256, grain=16, pool_pieces=30)
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 255,
        *(generate_prose(n, n) for n in range(150)),
        generate_prose("long", 50_000),
    ]
    pieces = pack_documents(documents(spark, texts), settings=settings)
    rows = pieces.collect()
    by_document = group_contiguous_pieces(rows, "doc_id", "start")
    for doc_id, text in enumerate(texts):
        ids = np.frombuffer(b"".join(piece.ids for piece in by_document[doc_id]), "<u4")
        assert ids.tolist() == expected_token_ids(tokenizer, text)
        assert {piece.doc_tokens for piece in by_document[doc_id]} == {len(ids)}

    by_sequence = group_contiguous_pieces(rows, "sequence_id", "offset")
    sequences = assemble_sequences(pieces, pad_id=-1, settings=settings).collect()
    assert len(sequences) == len(by_sequence)
    for sequence_id, input_ids, lengths in sequences:
        ids = np.frombuffer(
            b"".join(piece.ids for piece in by_sequence[sequence_id]), "<u4"
        )
        assert input_ids == [*ids, *[-1] * (256 - sum(lengths))]


@pytest.mark.parametrize("tokens", [700, 1300])
def test_packs_equal_length_documents_with_little_padding(spark, tokens):
    rows = pack_documents(
        documents(spark, [" a" * (tokens - 1)] * 500).coalesce(1)
    ).collect()
    by_document = group_contiguous_pieces(rows, "doc_id", "start")
    assert [
        sum(piece.length for piece in pieces) for pieces in by_document.values()
    ] == [tokens] * 500
    assert 500 * tokens > 0.97 * 2048 * len(
        group_contiguous_pieces(rows, "sequence_id", "offset")
    )


def test_sequence_ids_are_unique_across_coalesced_partitions(spark):
    docs = spark.range(0, 6, numPartitions=3).selectExpr(
        "id AS doc_id", "'word' AS text"
    )
    rows = pack_documents(docs).coalesce(1).collect()
    assert len(group_contiguous_pieces(rows, "sequence_id", "offset")) == 3


def test_query_packs_stored_documents_with_little_padding(spark, sample_dir, tokenizer):
    rows = packed_pieces(spark, sample_dir).collect()
    by_document = group_contiguous_pieces(rows, "doc_id", "start")
    for doc_id, text in zip(sorted(by_document), read_texts(sample_dir), strict=True):
        ids = np.array(expected_token_ids(tokenizer, text), "<u4")
        assert sum(piece.length for piece in by_document[doc_id]) == len(ids)
        for piece in by_document[doc_id]:
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start :][: piece.length])
    sequence_lengths = [
        sum(p.length for p in pieces)
        for pieces in group_contiguous_pieces(rows, "sequence_id", "offset").values()
    ]
    assert max(sequence_lengths) <= 2048
    assert sum(sequence_lengths) > 0.98 * 2048 * len(sequence_lengths)
