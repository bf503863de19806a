import re
from collections import Counter, defaultdict
from math import comb

import pytest
from pyspark.sql.functions import col, when

from starstream.llm.corpus import WORD
from starstream.llm.mixing import MixSettings, mix_sources, plan_mix
from starstream.llm.queries import source_mix, standard_weights
from starstream.llm.splitting_tree import assign_blocks_to_shards, hypergeometric
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
)

SMALL_SETTINGS = MixSettings(block_words=40, blocks_per_shard=8)


def reference_targets(sizes):
    """Compute source targets by capping allocations and redistributing the excess until all fit."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: n % 3 + 1 for n, source in enumerate(sources)}
    targets = {}
    while weights:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        over_cap = [
            source for source in weights if scale * weights[source] > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in over_cap:
            targets[source] = 3 * sizes[source]
            del weights[source]
    return targets


def assert_targets_are_met(rows):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        source_rows = by_source[source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert source_rows[0].target == pytest.approx(target)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
        assert all(
            row.taken in [n * row["size"] for n in range(4)] for row in source_rows
        )


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["blank"] * 3 + ["hot"] * 120 + ["Zed"] * 30 + ["tiny", "é"] + [None] * 25
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_prose(n, 5 + n % 40)
            for n in range(len(sources) - len(EDGE_CASE_TEXTS))
        ),
    ]
    return documents(spark, texts, source=sources)


def test_plan_meets_targets_and_mix_matches_plan_after_repartitioning(spark, docs):
    plan = collect_sorted_by_id(plan_mix(docs, standard_weights(), SMALL_SETTINGS))
    texts = [row.text or "" for row in collect_sorted_by_id(docs)]
    assert [row["size"] for row in plan] == [
        len(re.findall(WORD, text)) for text in texts
    ]
    assert_targets_are_met(plan)

    mixed = mix_sources(
        docs.repartition(7), standard_weights(), SMALL_SETTINGS
    ).collect()
    assert sorted(
        (row.shard, row.position, row.doc_id, row.text) for row in mixed
    ) == sorted(
        (*placement, row.doc_id, texts[row.doc_id])
        for row in plan
        for placement in row.placements
    )
    shards = defaultdict(list)
    for row in mixed:
        shards[row.shard].append(row.position)
    assert len(shards) > 8
    assert all(
        positions == list(range(len(positions))) for positions in shards.values()
    )


def test_excludes_sources_without_positive_weight_and_caps_upsampling(spark, docs):
    weight = when(col("source") == "Zed", 1).when(col("source") == "hot", -1)
    for row in plan_mix(docs, weight).collect():
        assert row.taken == (3 * row["size"] if row.source == "Zed" else 0)


def test_query_meets_targets_without_python_udfs(spark, sample_dir):
    result = source_mix(spark, sample_dir)
    assert_targets_are_met(result.collect())
    assert not re.search("Python|Arrow|Pandas", result._jdf.queryExecution().toString())


def test_assigns_each_block_once_to_full_randomly_mixed_shards(spark):
    quotas = spark.sql(
        "VALUES (0, 3000), (1, 1), (2, 0), (3, 1502) AS t(source_rank, blocks)"
    )
    assignments = assign_blocks_to_shards(quotas, blocks_per_shard=15, seed=1).collect()
    assert sorted(row[:2] for row in assignments) == [
        (source, block)
        for source, n_blocks in quotas.collect()
        for block in range(n_blocks)
    ]
    assert Counter(row.shard for row in assignments) == dict.fromkeys(
        range(300), 15
    ) | {300: 3}
    last_source_counts = Counter(
        row.shard for row in assignments if row.source_rank == 3
    )
    variance = sum((last_source_counts[shard] - 5) ** 2 for shard in range(300)) / 300
    assert variance == pytest.approx(15 * 1 / 3 * 2 / 3, rel=0.25)


@pytest.mark.parametrize(
    "population, marked, draws", [(12, 9, 7), (900, 300, 450), (5, 5, 2)]
)
def test_samples_follow_hypergeometric_distribution(spark, population, marked, draws):
    sample_expr = hypergeometric(f"{population}L", f"{marked}L", f"{draws}L", "id")
    observed = Counter(
        row[0] for row in spark.range(5000).selectExpr(sample_expr).collect()
    )
    for successes in range(draws + 1):
        n_combinations = comb(marked, successes) * comb(
            population - marked, draws - successes
        )
        assert observed[successes] / 5000 == pytest.approx(
            n_combinations / comb(population, draws), abs=0.02
        )
