"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each n-gram of ``gram`` code points is hashed, and the minimum of each sliding window of ``window``
hashes is selected, taking the rightmost on ties. A fingerprint lists the selected hashes and their
positions. Two texts that share a passage of ``gram + window - 1`` code points are guaranteed to
share a hash from that passage, and a passage shorter than ``gram`` is never matched.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    conv,
    lit,
    regexp_extract_all,
    struct,
    substring,
    transform,
)

from starstream.llm import arrays, corpus, texts

_HASH_DIGITS = arrays.HASH_BITS // 4
_POSITION_DIGITS = 8
_ENTRY_DIGITS = _HASH_DIGITS + _POSITION_DIGITS


@dataclass(frozen=True)
class WinnowingSettings:
    """The defaults detect any shared passage of 64 code points and select about 1 in 23 hashes."""

    gram: int = 20
    window: int = 45

    def __post_init__(self):
        if self.gram < 1 or not 1 <= self.window <= arrays.MAX_WINDOW:
            raise ValueError(
                f"need gram >= 1 and a window from 1 to {arrays.MAX_WINDOW}"
            )

    @property
    def guarantee(self) -> int:
        """The minimum length at which a shared passage is guaranteed to be detected."""
        return self.gram + self.window - 1


class SelectedHashes(NamedTuple):
    """The selected hashes of a batch and their positions, grouped by document."""

    hashes: np.ndarray
    positions: np.ndarray
    offsets: np.ndarray


def winnow(documents: pa.Array, settings: WinnowingSettings) -> SelectedHashes:
    """Select each document's fingerprint hashes, padding short documents to one full window."""
    utf32_texts = [text.decode().encode("utf-32-le") for text in documents.to_pylist()]
    lengths = np.array([len(text) // 4 for text in utf32_texts], np.int64)
    code_points = b"".join(
        text.ljust(4 * settings.guarantee, b"\xff") for text in utf32_texts if text
    )
    padded_lengths = np.maximum(lengths, settings.guarantee) * (lengths > 0)
    offsets = arrays.lengths_to_offsets(padded_lengths)

    hashes = arrays.rolling_hashes(np.frombuffer(code_points, "<u4"), settings.gram)
    gram_counts = np.maximum(lengths - settings.gram + 1, 1)
    pad_counts = np.maximum(settings.window - gram_counts, 0) * (lengths > 0)
    hashes[arrays.expand_ranges(offsets[:-1] + gram_counts, pad_counts)] = (
        1 << arrays.HASH_BITS
    ) - 1

    minima = arrays.sliding_argmin(hashes, settings.window)
    ends = offsets[1:][lengths > 0][:-1]
    within_document = ~arrays.spans_to_mask(
        ends - settings.guarantee + 1, ends, len(minima)
    )
    minima = minima[within_document]
    indices = minima[arrays.run_start_mask(minima)]
    hash_offsets = np.searchsorted(indices, offsets)
    return SelectedHashes(
        hashes[indices],
        indices - np.repeat(offsets[:-1], np.diff(hash_offsets)),
        hash_offsets,
    )


def _encode_hex(selected: SelectedHashes) -> pa.Array:
    hashes = (
        selected.hashes.astype(">u8")
        .view(np.uint8)
        .reshape(-1, 8)[:, -_HASH_DIGITS // 2 :]
    )
    positions = selected.positions.astype(">u4").view(np.uint8).reshape(-1, 4)
    digits = np.hstack([hashes, positions]).tobytes().hex().encode()
    return texts.binary_array(
        np.frombuffer(digits, np.uint8), selected.offsets * _ENTRY_DIGITS
    )


def _hash_sets(selected: SelectedHashes) -> list[set[int]]:
    return [
        set(hashes.tolist())
        for hashes in np.split(selected.hashes, selected.offsets[1:-1])
    ]


def _jaccard(left: set[int], right: set[int]) -> float:
    n_shared = len(left & right)
    return n_shared / (len(left) + len(right) - n_shared) if left or right else 1.0


def _fingerprint_batch(
    documents: pa.Array,
    *others: pa.Array,
    names: Sequence[str],
    settings: WinnowingSettings,
) -> corpus.Columns:
    selected = winnow(documents, settings)
    columns = {"fingerprint": _encode_hex(selected)}
    document_hash_sets = _hash_sets(selected) if others else []
    for name, other in zip(names, others):
        selected = winnow(other, settings)
        columns[f"{name}_fingerprint"] = _encode_hex(selected)
        columns[f"near_{name}"] = list(
            map(_jaccard, document_hash_sets, _hash_sets(selected))
        )
    return columns


def fingerprint_texts(
    rows: DataFrame,
    against: Sequence[str] = (),
    settings: WinnowingSettings = WinnowingSettings(),
) -> DataFrame:
    """Add the ``fingerprint`` of ``text`` without a shuffle; see :func:`decode_fingerprint`.

    For each text column named in ``against``, also add ``<name>_fingerprint`` and ``near_<name>``,
    the Jaccard similarity of the two fingerprints' hash sets.

    A text shorter than a window yields one hash, and one shorter than an n-gram is hashed whole.
    Null or empty text yields an empty fingerprint, whose similarity is 1 to itself and 0 to any
    other. The package's rules for malformed input apply.
    """
    comparison_fields = [
        f"`{name}_fingerprint` string, `near_{name}` double" for name in against
    ]
    return corpus.with_arrow_columns(
        rows,
        partial(_fingerprint_batch, names=tuple(against), settings=settings),
        [corpus.to_utf8_bytes(name) for name in ("text", *against)],
        ", ".join(["fingerprint string", *comparison_fields]),
        portion_bytes=(1 + len(against)) * texts.CHUNK_BYTES // 2,
    )


def decode_fingerprint(fingerprint: Column | str) -> Column:
    """Decode a fingerprint to an array of (hash, position); equal hashes locate shared passages."""

    def parse_hex(entry: Column, start: int, n_digits: int) -> Column:
        return conv(substring(entry, start, n_digits), 16, 10).cast("long")

    return transform(
        regexp_extract_all(fingerprint, lit(f".{{{_ENTRY_DIGITS}}}"), 0),
        lambda entry: struct(
            parse_hex(entry, 1, _HASH_DIGITS).alias("hash"),
            parse_hex(entry, 1 + _HASH_DIGITS, _POSITION_DIGITS).alias("position"),
        ),
    )
