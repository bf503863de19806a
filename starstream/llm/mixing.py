"""Mix sources by target weight and distribute them evenly across shuffled shards.

Each source's documents are sorted in a seeded random order, repeated as needed to reach its target,
and split into blocks of equal word count. :mod:`starstream.llm.splitting_tree` assigns the blocks
to shards, and documents are shuffled within each shard. Planning uses only document sizes and runs
no Python on the executors. Only the table with one row per source is processed in a single task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nanvl,
    pmod,
    regexp_count,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from starstream.llm import corpus
from starstream.llm.splitting_tree import assign_blocks_to_shards


@dataclass(frozen=True)
class MixSettings:
    """The size and layout of a mix.

    :param share: word count of the mix, as a multiple of the corpus word count.
    :param max_epochs: maximum uses per document; a source's excess is redistributed to the others.
    :param block_words: number of words per block.
    :param blocks_per_shard: number of blocks per shard; each shard is shuffled by a single task.
    """

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 4096
    blocks_per_shard: int = 64
    seed: int = 0

    def __post_init__(self):
        if (
            self.share < 0
            or min(self.max_epochs, self.block_words, self.blocks_per_shard) < 1
        ):
            raise ValueError(
                "share must not be negative, and the counts must be positive"
            )


def _document_sizes(docs: DataFrame) -> DataFrame:
    """Count the words in each document. The source is wrapped in a struct for null-safe joins."""
    return corpus.stage(
        docs.select(
            monotonically_increasing_id().alias("row"),
            corpus.document_key("source").alias("key"),
            struct(col("source").cast("string").alias("source")).alias("origin"),
            regexp_count(corpus.sanitize_text(), lit(corpus.WORD))
            .cast("long")
            .alias("size"),
        )
    )


def _compute_source_targets(
    sizes: DataFrame, weight: Column, settings: MixSettings
) -> DataFrame:
    """Compute each source's target as its weight times a common scale factor, up to its cap.

    Sources saturate in order of cap-to-weight ratio. Each source gives a candidate factor by
    treating earlier sources as capped and allocating the remaining words by weight. No candidate
    exceeds the true factor and at least one equals it, so the maximum is used.
    """
    by_name = Window.orderBy(col("source").asc_nulls_last())
    sources = (
        sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"), count("*").alias("source_documents"))
        .withColumn("source", col("origin.source"))
        .withColumn("source_rank", row_number().over(by_name) - 1)
        .withColumn(
            "weight", greatest(nanvl(weight.cast("double"), lit(0.0)), lit(0.0))
        )
    )
    cap = col("source_size") * settings.max_epochs
    all_sources = Window.partitionBy()
    by_saturation = Window.orderBy(
        try_divide(cap, "weight").asc_nulls_last(), "source_rank"
    )
    preceding_caps = F.sum(cap).over(by_saturation) - cap
    preceding_weight = F.sum("weight").over(by_saturation) - col("weight")
    scale_factor = try_divide(
        F.sum("source_size").over(all_sources) * settings.share - preceding_caps,
        F.sum("weight").over(all_sources) - preceding_weight,
    )
    return corpus.stage(
        sources.withColumn(
            "level", when(col("weight") > 0, scale_factor).otherwise(0.0)
        )
        .withColumn(
            "target", least(cap, F.max("level").over(all_sources) * col("weight"))
        )
        .withColumn("blocks", ceil(col("target") / settings.block_words))
    )


def _add_cumulative_words(docs: DataFrame, seed: int) -> DataFrame:
    """Add ``before``: the number of words preceding each document in its source's random order.

    To avoid skew, a source with n documents is summed in about sqrt(n) sections of sqrt(n)
    documents each, so even one that holds most of the corpus is distributed across the cluster.
    """
    n_sections = ceil(sqrt("source_documents"))
    docs = docs.withColumn("luck", xxhash64(lit(seed), "key"))
    docs = docs.withColumn("section", pmod("luck", n_sections))
    source_window = Window.partitionBy("source_rank").orderBy("section")
    section_window = Window.partitionBy("source_rank", "section").orderBy("luck", "row")
    section_starts = (
        docs.groupBy("source_rank", "section")
        .agg(F.sum("size").alias("words"))
        .withColumn("section_start", F.sum("words").over(source_window) - col("words"))
    )
    word_offset = (
        col("section_start") + F.sum("size").over(section_window) - col("size")
    )
    return docs.join(section_starts, ["source_rank", "section"]).withColumn(
        "before", word_offset
    )


def _sample_documents(
    sizes: DataFrame, sources: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return one row per sampled document and epoch, assigned to the block holding its midpoint."""
    with_offsets = _add_cumulative_words(
        sizes.filter("size > 0").join(sources, "origin"), settings.seed
    )
    midpoint = col("epoch") * col("source_size") + col("before") + col("size") / 2
    samples = (
        with_offsets.withColumn("epoch", explode(lit(list(range(settings.max_epochs)))))
        .filter(midpoint < col("target"))
        .withColumn("block", floor(midpoint / settings.block_words))
    )
    blocks = assign_blocks_to_shards(sources, settings.blocks_per_shard, settings.seed)
    sort_key = struct(
        xxhash64("luck", "epoch", "before"), "source_rank", "epoch", "before"
    )
    return samples.join(blocks, ["source_rank", "block"]).select(
        "row", "key", "shard", sort_key.alias("turn")
    )


def _position_in_shard(shard_col: str, sort_col: str) -> Column:
    return row_number().over(Window.partitionBy(shard_col).orderBy(sort_col)) - 1


def plan_mix(
    docs: DataFrame, weight: Column, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return the number of words each document contributes to the mix, and its shard positions.

    ``weight`` is an expression evaluated per source. It may use ``source``, ``source_size`` and
    ``source_rank`` (zero-based, ordered by code point, nulls last). The result has doc_id, size,
    source_size, target, taken, source and placements (shard and position of each sampled copy).

    Documents are never split, so a source misses its target by at most half a document. Null is
    treated as a regular source; null or negative weights count as zero. Text with no words is never
    sampled. Only identical rows can tie in the random order, so the result is deterministic. The
    package's rules for malformed input apply.
    """
    sizes = _document_sizes(docs)
    sources = _compute_source_targets(sizes, weight, settings)
    placements = (
        _sample_documents(sizes, sources, settings)
        .withColumn("position", _position_in_shard("shard", "turn"))
        .groupBy("row")
        .agg(sort_array(collect_list(struct("shard", "position"))).alias("placements"))
    )
    return (
        sizes.join(sources, "origin")
        .join(placements, "row", "left")
        .withColumn("placements", coalesce("placements", array()))
        .withColumn("taken", col("size") * size("placements"))
        .select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "placements",
        )
    )


def mix_sources(
    docs: DataFrame, weight: Column, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return one row per document copy planned by :func:`plan_mix`, with its shard and position.

    Each shard is contained in a single partition and sorted by position.
    """
    sizes = _document_sizes(docs)
    samples = _sample_documents(
        sizes, _compute_source_targets(sizes, weight, settings), settings
    )
    key_col = corpus.temp_column_name()
    shard_col = corpus.temp_column_name()
    sort_col = corpus.temp_column_name()
    return (
        docs.withColumn(key_col, corpus.document_key("source"))
        .dropDuplicates([key_col])
        .join(
            samples.select("key", "shard", "turn").toDF(key_col, shard_col, sort_col),
            key_col,
        )
        .withColumns(
            {
                "shard": col(shard_col),
                "position": _position_in_shard(shard_col, sort_col),
            }
        )
        .drop(key_col, shard_col, sort_col)
    )
