import hashlib
import re
from collections import Counter

import pytest

from starstream.llm import corpus
from starstream.llm.queries import repeated_passages
from starstream.llm.substring_dedup import SubstringSettings, remove_repeated_passages
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
    read_texts,
)
from tests.plans import get_executed_plan


def brute_force(texts, window_size):
    """Yield each text's removed spans and remaining bytes by counting every sliding window."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        text[n : n + window_size]
        for text in encoded
        for n in range(len(text) - window_size + 1)
    )
    for text in encoded:
        removed_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if counts[text[start : start + window_size]] > 1:
                removed_mask[start : start + window_size] = b"\x01" * window_size
        spans = [match.span() for match in re.finditer(b"\x01+", removed_mask)]
        yield spans, bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )


def texts_with_duplicates():
    passage = generate_prose("passage", 70)
    ascii_text = generate_prose("plain", 90, list("abcdefgh"))
    return [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_prose(n, 5 * n)} {passage[n:]} {generate_prose(-n, 40)}"
            for n in range(25)
        ),
        *[generate_prose("copy", 80)] * 3,
        generate_prose("copy", 80).replace(" ", "_", 1),
        generate_prose("twice", 50) * 2,
        f"<{ascii_text[:199]}>",
        f"[{ascii_text[:199]}]",
        f"<{ascii_text[100:300]}>",
        f"[{ascii_text[100:300]}]",
        "z" * 200,
        "y" * 201,
        "ha " * 2000,
        generate_prose("cut", 40)[:120],
        generate_prose("cut", 40)[120:],
        generate_prose("cut", 40),
        generate_prose("long", 60_000) + passage,
    ]


@pytest.mark.parametrize(
    "settings",
    [
        SubstringSettings(),
        SubstringSettings(bucket_bytes=2000, stretch_bytes=300),
        SubstringSettings(
            min_bytes=16, trigger_bytes=3, phrase_bytes=4, anchor_bytes=6
        ),
    ],
    ids=["standard", "crowded buckets", "short windows"],
)
def test_deduplication_matches_brute_force(spark, settings):
    texts = texts_with_duplicates()
    rows = collect_sorted_by_id(
        remove_repeated_passages(documents(spark, texts), settings)
    )
    actual = [(list(map(tuple, row.removed_spans)), row.kept_bytes) for row in rows]
    assert actual == list(brute_force(texts, settings.min_bytes))
    assert all(row.n_bytes - row.n_removed == len(row.kept_bytes) for row in rows)


def test_rows_with_same_id_stay_separate_and_all_copies_of_duplicate_text_are_removed(
    spark,
):
    texts = [generate_prose(n, 60) for n in (1, 1, 2, 3, 4)]
    rows = remove_repeated_passages(
        documents(spark, texts, [7, 7, 7, None, None])
    ).collect()
    assert sorted(row.kept_text for row in rows) == sorted(["", "", *texts[2:]])


def test_query_matches_brute_force(spark, sample_dir):
    rows = collect_sorted_by_id(repeated_passages(spark, sample_dir))
    assert any(row.n_removed for row in rows)
    assert [(row.n_spans, row.kept_sha256) for row in rows] == [
        (len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for spans, kept_bytes in brute_force(read_texts(sample_dir), 200)
    ]


def test_uses_broadcast_join_when_few_buckets_are_skewed(spark, monkeypatch):
    plans, original_stage = [], corpus.stage
    monkeypatch.setattr(
        corpus,
        "stage",
        lambda df: plans.append(get_executed_plan(df)) or original_stage(df),
    )
    texts = [
        *(generate_prose(n, 200) for n in range(2000)),
        *[generate_prose("copy", 60)] * 500,
    ]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    try:
        remove_repeated_passages(
            documents(spark, texts), SubstringSettings(bucket_bytes=50_000)
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert set(re.findall(r"(\w+Join) \[anchor", "".join(plans))) == {
        "BroadcastHashJoin"
    }
