"""Assign blocks from several sources to shards, emulating a global random shuffle.

Each tree node represents a range of shards and holds their block quota for each source. A split
assigns a multivariate hypergeometric sample of those blocks to the left child and the remainder to
the right. Quotas are therefore met exactly, and all nodes of a level split in parallel. Randomness
comes from seeded hashes, so task retries are deterministic. Everything is implemented in Spark SQL.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

_LEVELS_PER_SHUFFLE = 8
_PERMUTATION_ROUNDS = 32


def _uniform(*keys: str) -> str:
    """Return SQL for a uniform value in [0, 1), derived deterministically from ``keys``."""
    return f"(shiftrightunsigned(xxhash64({', '.join(keys)}), 11) / {2**53}D)"


def hypergeometric(population: str, successes: str, draws: str, seed: str) -> str:
    """Return SQL that samples how many of ``successes`` occur in ``draws`` from ``population``.

    Uses single-pass weighted reservoir sampling over the outcomes near the mean. By Hoeffding's
    bound, the total probability of the truncated tails is below double precision.
    """
    failures = f"({population} - {successes})"
    mean = f"(double({successes}) * {draws} / {population})"
    max_deviation = (
        f"sqrt(20 * least({successes}, {failures}, {draws}, {population} - {draws}))"
    )
    return f"""aggregate(
        sequence(
            greatest(0L, {draws} - {failures}, floor({mean} - {max_deviation})),
            least({successes}, {draws}, ceil({mean} + {max_deviation}))),
        named_struct('weight', 1D, 'total', 0D, 'pick', 0L),
        (walk, hits) -> named_struct(
            'weight', walk.weight * ({successes} - hits) * ({draws} - hits)
                / (hits + 1) / ({failures} - {draws} + hits + 1),
            'total', walk.total + walk.weight,
            'pick', if(
                {_uniform(seed, "hits")} * (walk.total + walk.weight) < walk.weight,
                hits, walk.pick)),
        walk -> walk.pick)"""


def _split_nodes(nodes: DataFrame, blocks_per_shard: int, seed: int) -> DataFrame:
    """Split each node in two. A single-shard node has an empty left child, so it is unchanged."""
    sample_expr = hypergeometric(
        "urn.blocks",
        "quota.blocks",
        "urn.draws",
        f"{seed}, shard, shards, quota.source_rank",
    )
    left_counts = f"""aggregate(
        quotas,
        named_struct(
            'blocks', aggregate(quotas, 0L, (total, quota) -> total + quota.blocks),
            'draws', (shards div 2) * {blocks_per_shard},
            'drawn', cast(array() AS array<bigint>)),
        (urn, quota) -> transform(array({sample_expr}), taken -> named_struct(
            'blocks', urn.blocks - quota.blocks,
            'draws', urn.draws - taken,
            'drawn', concat(urn.drawn, array(taken))))[0],
        urn -> urn.drawn)"""

    def build_child(first_shard: str, num_shards: str, slot: str, blocks: str) -> str:
        quota = f"named_struct('source_rank', q.source_rank, 'slot', {slot}, 'blocks', {blocks})"
        quotas = f"filter(transform(quotas, (q, i) -> {quota}), q -> q.blocks > 0)"
        return f"named_struct('shard', {first_shard}, 'shards', {num_shards}, 'quotas', {quotas})"

    left = build_child("shard", "shards div 2", "q.slot", "drawn[i]")
    right = build_child(
        "shard + shards div 2",
        "shards - shards div 2",
        "q.slot + drawn[i]",
        "q.blocks - drawn[i]",
    )
    children = (
        f"inline(transform(array({left_counts}), drawn -> array({left}, {right}))[0])"
    )
    return nodes.selectExpr(children).filter("shards > 0")


def _permute_index(index: str, size: str, seed: str) -> str:
    """Return SQL that maps ``index`` through a swap-or-not permutation of ``size`` elements."""
    partner = f"pmod(pmod(xxhash64({seed}, turn), {size}) - place, {size})"
    should_swap = f"xxhash64({seed}, turn, greatest(place, {partner})) < 0"
    rounds = f"sequence(1, {_PERMUTATION_ROUNDS})"
    return f"aggregate({rounds}, {index}, (place, turn) -> if({should_swap}, {partner}, place))"


def assign_blocks_to_shards(
    quotas: DataFrame, blocks_per_shard: int, seed: int
) -> DataFrame:
    """Turn (source_rank, blocks) into one row (source_rank, block, shard) for every block.

    Every shard but the last gets exactly ``blocks_per_shard``. A shard's share of a source is a
    range of slots, which a permutation maps to blocks, so no block is drawn twice.
    """
    quotas = quotas.select("source_rank", col("blocks").cast("long")).filter(
        "blocks > 0"
    )
    total_blocks = quotas.agg(F.sum("blocks")).first()[0] or 0
    num_shards = max(1, -(-total_blocks // blocks_per_shard))
    nodes = quotas.selectExpr(
        "0L AS shard",
        f"{num_shards}L AS shards",
        "sort_array(collect_list(struct(source_rank, 0L AS slot, blocks))) AS quotas",
    )
    num_partitions = int(quotas.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = _split_nodes(nodes, blocks_per_shard, seed)
        if level % _LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition(num_partitions, "shard")
    slots = nodes.selectExpr("shard", "inline(quotas)").selectExpr(
        "shard", "source_rank", "explode(sequence(slot, slot + blocks - 1)) AS slot"
    )
    block = _permute_index("slot", "blocks", f"{seed}, source_rank")
    return slots.join(quotas, "source_rank").selectExpr(
        "source_rank", f"{block} AS block", "shard"
    )
