"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

If two fingerprints differ in at most ``d`` bits and are split into ``d // 2 + 1`` segments, some
segment differs in at most one bit. Each segment value is indexed once per bit, with that bit as a
wildcard, so an equi-join on these *deletion variants* finds every candidate pair. Candidates are
verified on the full fingerprint, and each connected component forms a group.

Fingerprints are deduplicated before the join, so exact duplicates enter it only once. Fingerprints
that share a segment value are bucketed into *cells* of bounded size. To handle skew, the cells of a
hot value are compared pairwise across the cluster, and each task emits a spanning forest of its
matches rather than all pairs.

Tables that grow with the corpus use sort-merge joins. Spark would otherwise broadcast them based on
file size, which accounts for neither compression nor the variants that each row explodes into.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    getbit,
    inline,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from starstream.llm import arrays, corpus
from starstream.llm.components import connected_components, build_star_forest

_FINGERPRINT_BITS = 64
_COMPARISON_BATCH_SIZE = 2**19


@dataclass(frozen=True)
class SimHashSettings:
    """``cell_size`` is the mean cell size for hot segment values and does not affect the result."""

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    cell_size: int = 1024

    def __post_init__(self):
        if (
            min(self.shingle_words, self.cell_size) < 1
            or not 0 <= self.max_distance < _FINGERPRINT_BITS
        ):
            raise ValueError("need positive sizes and a distance from 0 to 63")


def simhash(text: bytes, settings: SimHashSettings) -> bytes:
    """Return the little-endian SimHash: the bits set in over half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    shifted = (
        words[offset:] for offset in range(min(settings.shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(settings.seed)), "<u8"
    )
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, _FINGERPRINT_BITS)
    return np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2).tobytes()


def _fingerprint_batch(
    documents: pa.Array, settings: SimHashSettings
) -> corpus.Columns:
    packed = b"".join(simhash(text, settings) for text in documents.to_pylist())
    return {"fingerprint": np.frombuffer(packed, "<i8")}


def _bucket_fingerprints(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Bucket distinct fingerprints by segment (low bit, width, value) into numbered cells."""
    num_segments = max(2, settings.max_distance // 2 + 1)
    segments = [
        struct(
            lit(low).alias("low"),
            lit(high - low).alias("width"),
            shiftright("fingerprint", low)
            .bitwiseAND((1 << high - low) - 1)
            .alias("value"),
        )
        for low, high in pairwise(
            _FINGERPRINT_BITS * i // num_segments for i in range(num_segments + 1)
        )
    ]
    members = fingerprints.distinct().select("fingerprint", inline(array(*segments)))
    segment_key = ["low", "width", "value"]
    salt_hash = xxhash64("fingerprint")
    cell_counts = members.groupBy(segment_key).agg(
        ceil(count("*") / settings.cell_size).alias("cells"),
        F.min(salt_hash).alias("first"),
    )
    # Number cells relative to one member's cell, so every value has a cell 0 to represent it.
    cell = pmod(salt_hash % col("cells") - col("first") % col("cells"), "cells")
    return corpus.stage(
        members.join(cell_counts.filter("cells > 1"), segment_key, "left")
        .fillna({"cells": 1, "first": 0})
        .groupBy(*segment_key, "cells", cell.alias("cell"))
        .agg(collect_list("fingerprint").alias("members"))
    )


def _candidate_segment_pairs(cells: DataFrame, max_distance: int) -> DataFrame:
    """Return pairs of segment values that share a deletion variant.

    Pairs of single-cell values are pruned unless two distinct members are within ``max_distance``.

    The value with a 0 at the wildcard bit joins the value with a 1. A value would match itself on
    every variant, so self-matches are restricted to the first.
    """
    variants = (
        cells.filter("cell = 0")
        .withColumn("wildcard", explode(sequence(lit(0), col("width") - 1)))
        .withColumn("hidden", getbit("value", "wildcard"))
        .withColumn(
            "variant",
            expr(f"(value | 1L << wildcard) * {_FINGERPRINT_BITS} + low + wildcard"),
        )
    )
    left, right = (
        variants.filter(f"hidden = {bit} OR wildcard = 0").alias(side)
        for bit, side in enumerate("lr")
    )
    is_match = f"bit_count(a ^ b) BETWEEN 1 AND {max_distance}"
    is_candidate = f"l.cells * r.cells > 1 OR exists(l.members, a -> exists(r.members, b -> {is_match}))"
    return left.join(
        right.hint("merge"),
        expr(f"l.variant = r.variant AND l.value <= r.value AND ({is_candidate})"),
    ).selectExpr(
        "l.low",
        "l.value",
        "l.cells",
        "r.value AS other_value",
        "r.cells AS other_cells",
    )


def _candidate_cell_pairs(cells: DataFrame, segment_pairs: DataFrame) -> DataFrame:
    """Return the members of each candidate cell pair, partitioned by cell rather than by value."""
    left_cells = cells.select("low", "value", "cell", "members").hint("merge")
    right_cells = left_cells.toDF("low", "other_value", "other_cell", "other_members")
    return (
        segment_pairs.withColumn("cell", expr("explode(sequence(0, cells - 1))"))
        .join(left_cells, ["low", "value", "cell"])
        .withColumn(
            "other_cell",
            expr(
                "explode(sequence(if(value = other_value, cell, 0), other_cells - 1))"
            ),
        )
        .join(right_cells, ["low", "other_value", "other_cell"])
        .select("members", "other_members")
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[corpus.Columns]:
    for batch in batches:
        left, right = (column.flatten().to_numpy() for column in batch.columns)
        left_sizes, right_sizes = (
            pc.list_value_length(c).to_numpy() for c in batch.columns
        )
        right_starts = np.repeat(
            arrays.lengths_to_offsets(right_sizes)[:-1], left_sizes
        )
        pair_counts = np.repeat(right_sizes, left_sizes)
        nodes = parents = np.zeros(0, np.int64)
        for chunk in arrays.chunk_slices(pair_counts, _COMPARISON_BATCH_SIZE):
            src = np.repeat(left[chunk], pair_counts[chunk])
            dst = right[arrays.expand_ranges(right_starts[chunk], pair_counts[chunk])]
            is_match = np.bitwise_count((src ^ dst).view(np.uint64)) <= max_distance
            nodes, parents = build_star_forest(
                np.append(nodes, src[is_match]), np.append(parents, dst[is_match])
            )
        yield {"node": nodes, "parent": parents}


def group_fingerprints(
    df: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Add ``root``: the smallest ``fingerprint`` in each connected component of near-duplicates."""
    cells = _bucket_fingerprints(df.select("fingerprint"), settings)
    edges = corpus.map_batches(
        _candidate_cell_pairs(
            cells, _candidate_segment_pairs(cells, settings.max_distance)
        ),
        partial(_verify_candidates, max_distance=settings.max_distance),
        "node long, parent long",
    )
    parent_col = corpus.temp_column_name()
    roots = connected_components(edges).toDF("fingerprint", parent_col)
    joined = df.join(roots.hint("merge"), "fingerprint", "left")
    return joined.withColumn("root", coalesce(parent_col, "fingerprint")).drop(
        parent_col
    )


def _group_documents(
    docs: DataFrame, settings: SimHashSettings
) -> tuple[DataFrame, DataFrame]:
    """Return each row's key and fingerprint, and each fingerprint's root and ``first`` document."""
    fingerprinted = corpus.with_arrow_columns(
        docs,
        partial(_fingerprint_batch, settings=settings),
        [corpus.to_utf8_bytes()],
        "fingerprint long",
        portion_bytes=None,
    )
    doc_fingerprints = corpus.stage(
        fingerprinted.select(corpus.document_key().alias("key"), "fingerprint")
    )
    sort_key = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    representatives = doc_fingerprints.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first")
    )
    return doc_fingerprints, group_fingerprints(representatives, settings)


def near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the group's smallest ID) per row.

    Word comparison is case-insensitive for ASCII only. A text shorter than a shingle is treated as
    one shingle. A text with no words, including null, has fingerprint zero and is grouped like any
    other. A tied vote clears the bit. ``component_id`` is null only if every ID in the group is
    null. The package's conventions for edge-case input apply.
    """
    doc_fingerprints, groups = _group_documents(docs, settings)
    groups = corpus.stage(groups.select("fingerprint", "root", "first.key.doc_id"))
    component_ids = corpus.stage(
        groups.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    labeled = groups.join(component_ids.hint("merge"), "root").select(
        "fingerprint", "component_id"
    )
    joined = doc_fingerprints.join(labeled.hint("merge"), "fingerprint")
    return joined.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the row with the smallest ID in each group from :func:`near_duplicate_groups`.

    Identical rows are deduplicated to one copy. All columns are preserved unchanged.
    """
    _, groups = _group_documents(docs, settings)
    key_col = corpus.temp_column_name()
    keys_to_keep = groups.groupBy("root").agg(F.min("first")["key"].alias(key_col))
    keyed = docs.withColumn(key_col, corpus.document_key())
    return (
        keyed.join(keys_to_keep.hint("merge"), key_col, "left_semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )
