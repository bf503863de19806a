"""Remove every long passage that occurs more than once in a corpus.

A *window* is the ``min_bytes`` bytes starting at a given position. It is a duplicate if an adjacent
suffix in the corpus's suffix array starts with the same bytes. That array does not fit on one
machine, so it is built in buckets, each by prefix-free parsing:

1. A window's *anchor* is the prefix of the parse suffix at its minimum-hash trigger. It depends
   only on the window's bytes, so equal windows always map to the same bucket. Consecutive windows
   usually share an anchor and are grouped into a *run*.
2. Bucket sizes are counted without shuffling any text. Singleton buckets need no sorting, which
   resolves most of a corpus.
3. The text of the remaining runs is deduplicated, with counts, and shuffled to the buckets. Each
   bucket is highly repetitive, and :mod:`starstream.llm.prefix_free` sorts its suffixes.
4. Buckets too large for one task are processed recursively with longer anchors.

Hashes are used only for partitioning; windows are compared by their bytes. Each step outputs the
*unique* windows, since each belongs to one document. This avoids joining back to the many copies of
a duplicated passage.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    first,
    flatten,
    length,
    lit,
    posexplode,
    sequence,
    struct,
    substring,
    transform,
    when,
)

from starstream.llm import arrays, corpus, prefix_free, texts
from starstream.llm.corpus import Columns
from starstream.llm.suffix_arrays import suffix_lengths

_DOCUMENT_KEY = ("doc_id", "digest")
_COMPARISON_BATCH_SIZE = 2**14


@dataclass(frozen=True)
class SubstringSettings:
    """Only ``min_bytes`` affects the result; the other settings tune performance.

    :param min_bytes: minimum length of a duplicated passage to remove.
    :param trigger_bytes: width of the rolling hash that determines phrase boundaries.
    :param phrase_bytes: mean distance between triggers.
    :param anchor_bytes: initial number of bytes of a parse suffix used as its bucket key.
    :param bucket_bytes: buckets with more text than this are split.
    :param stretch_bytes: documents longer than this are processed in overlapping chunks.
    """

    min_bytes: int = 200
    trigger_bytes: int = 8
    phrase_bytes: int = 32
    anchor_bytes: int = 48
    bucket_bytes: int = 2**21
    stretch_bytes: int = 2**18

    def __post_init__(self):
        if not 2 <= self.trigger_bytes <= self.anchor_bytes <= self.min_bytes:
            raise ValueError("need 2 <= trigger_bytes <= anchor_bytes <= min_bytes")


class _Runs(NamedTuple):
    """Per-run row index, start position, window count, anchor and anchor occurrence count."""

    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    entries: np.ndarray


def _find_runs(
    data: np.ndarray, offsets: np.ndarray, settings: SubstringSettings
) -> _Runs:
    counts = np.diff(offsets) - settings.min_bytes + 1
    starts = arrays.expand_ranges(offsets[:-1], counts)
    window_offsets = arrays.lengths_to_offsets(counts)
    hashes = arrays.rolling_hashes(data, settings.trigger_bytes)
    anchor_positions = arrays.sliding_argmin(
        hashes, settings.min_bytes - settings.anchor_bytes + 1
    )[starts]
    change_points = np.flatnonzero(arrays.run_start_mask(anchor_positions))
    rows = arrays.segment_ids_at(window_offsets, change_points)
    anchors = arrays.rolling_hashes(data, settings.anchor_bytes)[
        anchor_positions[change_points]
    ].view(np.int64)
    # Periodic text repeats the same anchor every few bytes; merge these into bounded-length runs.
    section_ids = (change_points - window_offsets[rows]) // (8 * settings.min_bytes)
    run_starts = np.flatnonzero(arrays.run_start_mask(rows, anchors, section_ids))
    return _Runs(
        rows=rows[run_starts],
        starts=starts[change_points[run_starts]],
        windows=np.diff(change_points[run_starts], append=len(starts)),
        anchors=anchors[run_starts],
        entries=np.diff(run_starts, append=len(change_points)),
    )


def _locate_in_documents(
    batch: pa.RecordBatch, offsets: np.ndarray, rows: np.ndarray, positions: np.ndarray
) -> Columns:
    """Map each batch position to its document key and byte offset within that document."""
    starts = batch["start"].to_numpy()[rows] + positions - offsets[rows]
    return {name: batch[name].take(rows) for name in _DOCUMENT_KEY} | {"start": starts}


def _list_runs(
    batches: Iterator[pa.RecordBatch], settings: SubstringSettings
) -> Iterator[Columns]:
    for batch in batches:
        for chunks in texts.chunk_batch(batch):
            data, offsets = texts.flatten(chunks["data"])
            runs = _find_runs(data, offsets, settings)
            yield _locate_in_documents(chunks, offsets, runs.rows, runs.starts) | {
                "stretch": chunks["start"].take(runs.rows),
                "windows": runs.windows,
                "anchor": runs.anchors,
                "entries": runs.entries * chunks["copies"].to_numpy()[runs.rows],
            }


def _extract_run_texts(
    batches: Iterator[pa.RecordBatch], settings: SubstringSettings
) -> Iterator[Columns]:
    """Yield the text of each run whose start is not in its chunk's ``settled`` list."""
    for batch in batches:
        for chunks in texts.chunk_batch(batch):
            data, offsets = texts.flatten(chunks["data"])
            shifts = offsets[:-1] - chunks["start"].to_numpy()
            counts = pc.list_value_length(chunks["settled"]).fill_null(0).to_numpy()
            is_candidate = np.ones(len(data), bool)
            is_candidate[
                chunks["settled"].flatten().to_numpy() + np.repeat(shifts, counts)
            ] = False
            runs = _find_runs(data, offsets, settings)
            runs = _Runs(*(field[is_candidate[runs.starts]] for field in runs))
            yield _locate_in_documents(chunks, offsets, runs.rows, runs.starts) | {
                "anchor": runs.anchors,
                "copies": chunks["copies"].take(runs.rows),
                "data": texts.substrings(
                    data, runs.starts, runs.windows + settings.min_bytes - 1
                ),
            }


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by anchor into small batches without splitting any bucket."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        bucket_starts = np.flatnonzero(
            arrays.run_start_mask(combined["anchor"].to_numpy())
        )
        bounds = np.append(bucket_starts, len(combined))
        bucket_sizes = arrays.segment_sums(
            pc.binary_length(combined["data"]).to_numpy(), bounds
        )
        sub_batches = [
            combined[bounds[buckets.start] : bounds[buckets.stop]]
            for buckets in arrays.chunk_slices(bucket_sizes, texts.CHUNK_BYTES)
        ]
        yield from sub_batches[:-1]
        pending = sub_batches[-1:]
    yield from pending


def _equals_next(data: np.ndarray, order: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the windows in ``order`` that are byte-identical to the next one."""
    windows = sliding_window_view(data, width)
    is_equal = np.zeros(len(order), bool)
    for start in range(0, len(order) - 1, _COMPARISON_BATCH_SIZE):
        rows = windows[order[start : start + _COMPARISON_BATCH_SIZE + 1]]
        is_equal[start : start + len(rows) - 1] = (rows[:-1] == rows[1:]).all(axis=1)
    return is_equal


def _find_unique_ranges(
    batches: Iterator[pa.RecordBatch], settings: SubstringSettings
) -> Iterator[Columns]:
    """Yield ranges of single-copy windows that differ from both neighbours in suffix order."""
    for batch in _rebatch_by_bucket(batches):
        data, offsets = texts.flatten(batch["data"])
        lengths = np.diff(offsets)
        parse = prefix_free.parse_texts(
            data, offsets, settings.trigger_bytes, settings.phrase_bytes
        )
        window_starts = arrays.expand_ranges(
            offsets[:-1], lengths - settings.min_bytes + 1
        )
        order = prefix_free.sort_by_suffix(parse, window_starts)
        matches_next = _equals_next(data, order, settings.min_bytes)
        is_unique = np.zeros(len(data), bool)
        is_unique[order] = ~(matches_next | np.roll(matches_next, 1))
        is_unique &= np.repeat(batch["copies"].to_numpy() == 1, lengths)
        starts, ends = arrays.mask_to_spans(is_unique)
        rows = arrays.segment_ids_at(offsets, starts)
        yield _locate_in_documents(batch, offsets, rows, starts) | {
            "windows": ends - starts
        }


def _count_buckets(
    chunks: DataFrame, settings: SubstringSettings
) -> tuple[DataFrame, DataFrame]:
    """Per stretch, the runs that are alone in their bucket; and the anchors of crowded buckets."""
    runs = corpus.map_batches(
        chunks,
        partial(_list_runs, settings=settings),
        "anchor long, entries long, doc_id long, digest long, stretch int, start int, windows int",
    )
    buckets = runs.groupBy("anchor").agg(
        F.sum("entries").alias("entries"),
        F.sum(col("windows") + (settings.min_bytes - 1)).alias("bytes"),
        *(F.min(name).alias(name) for name in (*_DOCUMENT_KEY, "stretch", "start")),
    )
    is_singleton = col("entries") == 1
    num_windows = (
        (col("bytes") - (settings.min_bytes - 1)).try_cast("int").alias("windows")
    )
    staged = corpus.stage(
        buckets.filter(is_singleton | (col("bytes") > settings.bucket_bytes))
        .groupBy(
            *_DOCUMENT_KEY,
            "stretch",
            when(~is_singleton, col("anchor")).alias("anchor"),
        )
        .agg(collect_list(struct("start", num_windows)).alias("ranges"))
    )
    return staged.filter("anchor IS NULL"), staged.filter("anchor IS NOT NULL").select(
        "anchor"
    )


def _deduplicate_run_texts(
    chunks: DataFrame, singleton_runs: DataFrame, settings: SubstringSettings
) -> DataFrame:
    """Return distinct run texts in non-singleton buckets, each with a count and one location."""
    singleton_runs = singleton_runs.select(
        struct(*_DOCUMENT_KEY, col("stretch").alias("start")).alias("stretch"),
        col("ranges.start").alias("settled"),
        aggregate("ranges.windows", lit(0), lambda acc, n: acc + n).alias("windows"),
    )
    candidate_chunks = (
        chunks.withColumn("stretch", struct(*_DOCUMENT_KEY, "start"))
        .join(singleton_runs, "stretch", "left")
        .filter(~col("windows").eqNullSafe(length("data") - (settings.min_bytes - 1)))
        .drop("stretch", "windows")
    )
    run_texts = corpus.map_batches(
        candidate_chunks,
        partial(_extract_run_texts, settings=settings),
        "anchor long, data binary, copies long, doc_id long, digest long, start int",
    )
    return run_texts.groupBy("anchor", "data").agg(
        F.sum("copies").alias("copies"),
        *(first(name).alias(name) for name in (*_DOCUMENT_KEY, "start")),
    )


def _find_unique_windows(chunks: DataFrame, settings: SubstringSettings) -> DataFrame:
    """Return the ``ranges`` (start, windows) that occur once in ``chunks``, keyed by document."""
    singleton_runs, hot_anchors = _count_buckets(chunks, settings)
    unique_ranges = singleton_runs.select(*_DOCUMENT_KEY, "ranges")
    run_texts = corpus.stage(_deduplicate_run_texts(chunks, singleton_runs, settings))
    # Once the anchor spans the whole window, a bucket's texts are copies and already deduplicated.
    if settings.anchor_bytes < settings.min_bytes and not hot_anchors.isEmpty():
        next_settings = replace(
            settings, anchor_bytes=min(3 * settings.anchor_bytes, settings.min_bytes)
        )
        # Stage the anchors so Spark sees their small size and avoids shuffling the run texts.
        hot_anchors = corpus.stage(hot_anchors.hint("rebalance"))
        hot_texts = run_texts.join(hot_anchors, "anchor", "left_semi").drop("anchor")
        unique_ranges = unique_ranges.unionByName(
            _find_unique_windows(hot_texts, next_settings)
        )
        run_texts = run_texts.join(hot_anchors, "anchor", "left_anti")
    ranges = corpus.map_batches(
        run_texts.repartition("anchor").sortWithinPartitions("anchor"),
        partial(_find_unique_ranges, settings=settings),
        "doc_id long, digest long, start int, windows int",
    )
    return unique_ranges.unionByName(
        corpus.stage(ranges).select(
            *_DOCUMENT_KEY, array(struct("start", "windows")).alias("ranges")
        )
    )


def _chunk_documents(docs: DataFrame, settings: SubstringSettings) -> DataFrame:
    """Split documents into bounded, overlapping chunks so that each window lies in exactly one."""
    step = settings.stretch_bytes
    overlap = settings.min_bytes - 1
    chunks = transform(
        sequence(lit(1), length("data") - overlap, lit(step)),
        lambda start: substring("data", start, step + overlap),
    )
    return (
        docs.select(
            corpus.document_key().alias("key"), corpus.to_utf8_bytes().alias("data")
        )
        .filter(length("data") > overlap)
        .select("key.*", posexplode(chunks))
        .select(
            *_DOCUMENT_KEY,
            (col("pos") * step).alias("start"),
            lit(1).cast("long").alias("copies"),
            col("col").alias("data"),
        )
    )


def _remove_duplicate_spans(
    documents: pa.Array, unique: pa.Array, min_bytes: int
) -> Columns:
    """Remove the bytes covered by any window that is not listed in ``unique``."""
    data, offsets = texts.flatten(documents)
    ranges = unique.flatten()
    counts = pc.list_value_length(unique).fill_null(0).to_numpy()
    starts = ranges.field("start").to_numpy() + np.repeat(offsets[:-1], counts)
    is_unique = arrays.spans_to_mask(
        starts, starts + ranges.field("windows").to_numpy(), len(data)
    )
    starts, ends = arrays.mask_to_spans(
        (suffix_lengths(offsets) >= min_bytes) & ~is_unique
    )
    ends = ends + min_bytes - 1

    rows = arrays.segment_ids_at(offsets, starts)
    is_new_span = arrays.run_start_mask(rows) | (starts > np.roll(ends, 1))
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    rows = rows[is_new_span]
    span_offsets = np.searchsorted(starts, offsets)
    num_removed = arrays.segment_sums(ends - starts, span_offsets)
    kept_bytes = data[~arrays.spans_to_mask(starts, ends, len(data))]
    return {
        "n_bytes": np.diff(offsets),
        "n_removed": num_removed,
        "removed_spans": texts.list_array(
            span_offsets, start=starts - offsets[rows], end=ends - offsets[rows]
        ),
        "kept_bytes": texts.binary_array(
            kept_bytes, offsets - arrays.lengths_to_offsets(num_removed)
        ),
    }


def remove_repeated_passages(
    docs: DataFrame, settings: SubstringSettings = SubstringSettings()
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that occurs more than once.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal byte ranges), ``kept_bytes`` and
    ``kept_text``, in which partially removed characters are replaced with U+FFFD.

    Matches may overlap or occur within one document, but never cross document boundaries. All
    occurrences are removed, including those in duplicate rows, so no tie-breaking is needed. Nothing
    is removed from null or short texts. The package's conventions for edge-case input apply.
    """
    key_col = corpus.temp_column_name()
    ranges_col = corpus.temp_column_name()
    unique_ranges = (
        _find_unique_windows(_chunk_documents(docs, settings), settings)
        .groupBy(struct(*_DOCUMENT_KEY).alias(key_col))
        .agg(flatten(collect_list("ranges")).alias(ranges_col))
    )
    deduped = corpus.with_arrow_columns(
        docs.withColumn(key_col, corpus.document_key()).join(
            unique_ranges, key_col, "left"
        ),
        partial(_remove_duplicate_spans, min_bytes=settings.min_bytes),
        [corpus.to_utf8_bytes(), col(ranges_col)],
        "n_bytes long, n_removed long, removed_spans array<struct<start long, end long>>,"
        " kept_bytes binary",
        portion_bytes=8 * texts.CHUNK_BYTES,
    )
    return deduped.withColumn("kept_text", corpus.sanitize_text("kept_bytes")).drop(
        key_col, ranges_col
    )
