import numpy as np
import pyarrow as pa
import pytest

from starstream.llm.arrays import rolling_hashes
from starstream.llm.winnowing import (
    WinnowingSettings,
    fingerprint_texts,
    decode_fingerprint,
    winnow,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
)


def brute_force(text, settings):
    """Compute a reference fingerprint by hashing each k-gram and scanning every window."""
    if not text:
        return []
    code_points = [*map(ord, text), *[0xFFFFFFFF] * (settings.gram - len(text))]
    grams = (
        code_points[n : n + settings.gram]
        for n in range(len(code_points) - settings.gram + 1)
    )
    hashes = [int(rolling_hashes(np.array(gram), settings.gram)[0]) for gram in grams]
    min_positions = {
        min(
            range(len(hashes))[n : n + settings.window],
            key=lambda pos: (hashes[pos], -pos),
        )
        for n in range(max(1, len(hashes) - settings.window + 1))
    }
    return [(hashes[pos], pos) for pos in sorted(min_positions)]


@pytest.mark.parametrize(
    "settings", [WinnowingSettings(), WinnowingSettings(gram=3, window=4)]
)
def test_fingerprint_selects_rightmost_minimum_per_window(spark, settings):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 90,
        "ab" * 70,
        *(generate_prose(n, n * n) for n in range(1, 12)),
        "",
    ]
    result = fingerprint_texts(documents(spark, texts), settings=settings)
    rows = collect_sorted_by_id(
        result.withColumn("marks", decode_fingerprint("fingerprint"))
    )
    assert [list(map(tuple, row.marks)) for row in rows] == [
        brute_force(text, settings) for text in texts
    ]


def test_locates_shared_passage_at_guarantee_threshold():
    settings = WinnowingSettings()
    for seed in range(200):
        passage = generate_prose(seed, 40)[: settings.guarantee]
        prefix = generate_prose(f"lead{seed}", seed + 1)
        pair = [
            passage + generate_prose("one", 30),
            prefix + passage + generate_prose("other", 30),
        ]
        hashes, positions, offsets = winnow(pa.array(pair).cast(pa.binary()), settings)
        aligned_positions = positions - len(prefix) * (
            np.arange(len(hashes)) >= offsets[1]
        )
        entries = list(zip(hashes, aligned_positions))
        assert set(entries[: offsets[1]]) & set(entries[offsets[1] :])


def test_similarity_reflects_text_overlap(spark):
    text = generate_prose(1, 100_000)
    unrelated = generate_prose(2, 100_000)
    half_overlap = text[: len(text) // 2] + unrelated[: len(text) // 2]
    pairs = [
        (text, text),
        (text, half_overlap),
        (text, unrelated),
        (None, ""),
        (text, None),
    ]
    texts, other_texts = zip(*pairs)
    rows = collect_sorted_by_id(
        fingerprint_texts(documents(spark, texts, other=other_texts), against=["other"])
    )
    assert [row.near_other for row in rows] == pytest.approx(
        [1, 1 / 3, 0, 1, 0], abs=0.02
    )
    assert rows[0].fingerprint == rows[0].other_fingerprint == rows[1].fingerprint
