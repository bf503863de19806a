import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, xxhash64

from starstream.llm import corpus
from starstream.llm.components import connected_components
from starstream.llm.corpus import WORD
from starstream.llm.queries import near_duplicates
from starstream.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
)
from starstream.session import create_small_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
    read_texts,
)
from tests.plans import get_executed_plan


def reference_simhash(text):
    words = re.findall(
        WORD, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        words[n : n + 4] for n in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints, names, max_distance=4):
    """Link all pairs within the Hamming distance limit and propagate the minimum label to convergence."""
    bits = np.array([fingerprint % 2**64 for fingerprint in fingerprints], np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    names = np.array(names)
    while (
        names != (min_labels := np.where(adjacency, names, names.max()).min(axis=1))
    ).any():
        names = min_labels
    return names.tolist()


@pytest.mark.parametrize(
    "settings",
    [SimHashSettings(), SimHashSettings(cell_size=3), SimHashSettings(max_distance=1)],
)
def test_groups_match_all_pairs_comparison(spark, settings):
    rng, fingerprints = random.Random(0), []
    for _ in range(40):
        fingerprint, bit_positions = rng.getrandbits(64), range(
            rng.choice([21, 42, 64, 64])
        )
        for _ in range(25):
            fingerprint ^= sum(
                1 << 63 - bit for bit in rng.sample(bit_positions, rng.randint(0, 5))
            )
            fingerprints.append(fingerprint - 2**63)
    df = create_small_df(
        spark, [{"fingerprint": f} for f in fingerprints], "fingerprint long"
    )
    roots = reference_connected_components(
        fingerprints, fingerprints, settings.max_distance
    )
    assert sorted(group_fingerprints(df, settings).collect()) == sorted(
        zip(fingerprints, roots)
    )


def test_long_chain_resolves_to_single_root(spark):
    endpoints = xxhash64("id"), xxhash64(col("id") + 1)
    edges = spark.range(300).select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("parent")
    )
    parents = [row.parent for row in connected_components(edges).collect()]
    assert parents == [edges.agg(F.min("parent")).first()[0]] * 300


def test_fingerprints_and_groups_match_reference_for_edge_cases_and_edits(spark):
    original = generate_prose("original", 400)
    edits = [original.replace(" ", f" edit{n} ", 1) for n in range(20)]
    texts = [
        *EDGE_CASE_TEXTS,
        "A b\tC",
        "a B c",
        "a b c d e",
        "É",
        "é",
        *edits,
        generate_prose("long", 30_000),
    ]
    rows = collect_sorted_by_id(near_duplicate_groups(documents(spark, texts)))
    fingerprints = list(map(reference_simhash, texts))
    assert [row.fingerprint % 2**64 for row in rows] == fingerprints
    assert [row.component_id for row in rows] == reference_connected_components(
        fingerprints, range(len(texts))
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_prose(n, 50) for n in range(3))
    docs = documents(
        spark,
        [text_a, text_a, text_a, text_b, text_b, text_c],
        [5, 3, 3, None, 9, None],
    )
    assert collect_sorted_by_id(drop_near_duplicates(docs)) == [
        (3, text_a),
        (9, text_b),
        (None, text_c),
    ]


def test_query_groups_stored_documents(spark, sample_dir):
    rows = collect_sorted_by_id(near_duplicates(spark, sample_dir))
    fingerprints = list(map(reference_simhash, read_texts(sample_dir)))
    ids = [row.doc_id for row in rows]
    assert [row.fingerprint for row in rows] == [
        f"{bits:016x}" for bits in fingerprints
    ]
    assert (
        [row.component_id for row in rows]
        == reference_connected_components(fingerprints, ids)
        != ids
    )


def test_deduplication_does_not_broadcast_variants_cells_or_representatives(
    spark, monkeypatch
):
    plans, original_stage = [], corpus.stage
    monkeypatch.setattr(
        corpus,
        "stage",
        lambda df: plans.append(get_executed_plan(df)) or original_stage(df),
    )
    deduplicated = drop_near_duplicates(
        documents(spark, [generate_prose(n % 5, 50) for n in range(10)])
    )
    (comparison_plan,) = (plan for plan in plans if "variant" in plan)
    assert len(deduplicated.collect()) == 5
    assert "Broadcast" not in comparison_plan + get_executed_plan(deduplicated)


def test_component_id_assignment_does_not_broadcast_per_document_tables(spark):
    groups = near_duplicate_groups(
        documents(spark, [generate_prose(n % 2, 50) for n in range(4)])
    )
    assert [row.component_id for row in collect_sorted_by_id(groups)] == [0, 1, 0, 1]
    assert "Broadcast" not in get_executed_plan(groups)
