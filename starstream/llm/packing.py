"""Pack tokenized documents into training sequences with little padding.

Each document first fills as many full sequences as it can. The remainders are pooled, and
:mod:`starstream.llm.differencing` bin-packs each pool into sequences of nearly equal length. A pool
consists of consecutive rows from one partition, so no tokens are shuffled, memory is bounded by the
pool size, and the source distribution of a mixed corpus is preserved.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from starstream.llm import corpus, texts
from starstream.llm.differencing import pack_bins
from starstream.llm.tokenizing import BroadcastTokenizer

_PIECE_COLUMNS = {
    "doc_id": "long",
    "start": "long",
    "length": "long",
    "ids": "binary",
    "doc_tokens": "long",
    "sequence_id": "long",
    "offset": "long",
}
_ID_BYTES = 4
_CHUNK_BYTES = 3 * 2**20
_PIECES_PER_BATCH = 256
# monotonically_increasing_id stores the partition id above this many bits; so do sequence ids.
_LOCAL_ID_BITS = 33


@dataclass(frozen=True)
class PackingSettings:
    """Settings for splitting and pooling documents.

    :param capacity: maximum number of tokens per sequence.
    :param end_id: end-of-document token id, appended to each document.
    :param grain: differencing needs small items to balance its bins, so a remainder longer than
        half a sequence is split once, at the last multiple of this value. Set to 1 to disable.
    :param pool_pieces: number of pieces that are bin-packed together.
    :param max_padding: maximum fraction of extra sequences. A pool that exceeds it, as can happen
        with equal-length documents, has its longer pieces halved and is repacked.
    """

    capacity: int = 2048
    end_id: int = 1
    grain: int = 128
    pool_pieces: int = 512
    max_padding: float = 0.02

    def __post_init__(self):
        if min(self.capacity, self.grain, self.pool_pieces, self.max_padding) <= 0:
            raise ValueError(
                "capacity, grain, pool_pieces and max_padding must be positive"
            )


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    ids: bytes
    doc_tokens: int

    def cut_at(self, *split_points: int) -> Iterator["_Piece"]:
        for start, end in pairwise(sorted({0, *split_points, self.length})):
            ids = self.ids[start * _ID_BYTES : end * _ID_BYTES]
            yield self._replace(start=self.start + start, length=end - start, ids=ids)


def _split_document(
    doc_id: int | None, ids: bytes, settings: PackingSettings
) -> Iterator[_Piece]:
    n_tokens = len(ids) // _ID_BYTES
    remainder = n_tokens % settings.capacity
    tail_length = remainder % settings.grain if 2 * remainder > settings.capacity else 0
    document = _Piece(doc_id, start=0, length=n_tokens, ids=ids, doc_tokens=n_tokens)
    return document.cut_at(
        *range(0, n_tokens, settings.capacity), n_tokens - tail_length
    )


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch],
    tokenizer: BroadcastTokenizer,
    settings: PackingSettings,
) -> Iterator[_Piece]:
    end_token = settings.end_id.to_bytes(_ID_BYTES, "little")
    for chunk in chain.from_iterable(
        texts.chunk_batch(batch, _CHUNK_BYTES) for batch in batches
    ):
        ids, offsets = tokenizer.encoder().encode(chunk["text"])
        for doc_id, token_ids in zip(
            chunk["doc_id"].to_pylist(), np.split(ids, offsets[1:-1])
        ):
            yield from _split_document(
                doc_id, token_ids.tobytes() + end_token, settings
            )


def _pack_pool(pool: list[_Piece], settings: PackingSettings) -> list[list[_Piece]]:
    lengths = [piece.length for piece in pool]
    bins = pack_bins(lengths, settings.capacity, settings.max_padding)
    if bins is not None:
        return [[pool[index] for index in sorted(indices)] for _, indices in bins]
    max_length = max(lengths)
    halved = (
        piece.cut_at(piece.length // 2 * (2 * piece.length > max_length))
        for piece in pool
    )
    return _pack_pool(list(chain.from_iterable(halved)), settings)


def _pack_sequences(
    pieces: Iterable[_Piece], settings: PackingSettings
) -> Iterator[list[_Piece]]:
    pool = []
    for piece in pieces:
        if piece.length == settings.capacity:
            yield [piece]
            continue
        pool.append(piece)
        if len(pool) == settings.pool_pieces:
            yield from _pack_pool(pool, settings)
            pool = []
    yield from _pack_pool(pool, settings)


def _pack_partition(
    batches: Iterator[pa.RecordBatch],
    tokenizer: BroadcastTokenizer,
    settings: PackingSettings,
) -> Iterator[corpus.Columns]:
    def generate_rows() -> Iterator[tuple]:
        if (first_batch := next(batches, None)) is None:
            return
        # The first row's id uniquely identifies the partition, even when one task processes several
        # partitions or Spark assigns ids to a small table before partitioning it.
        partition_id = sum(divmod(first_batch["row"][0].as_py(), 1 << _LOCAL_ID_BITS))
        sequences = _pack_sequences(
            _tokenize_and_split(chain([first_batch], batches), tokenizer, settings),
            settings,
        )
        for sequence_id, sequence in enumerate(
            sequences, partition_id << _LOCAL_ID_BITS
        ):
            offset = 0
            for piece in sequence:
                yield *piece, sequence_id, offset
                offset += piece.length

    for rows in batched(generate_rows(), _PIECES_PER_BATCH):
        yield dict(zip(_PIECE_COLUMNS, zip(*rows)))


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece. Each token is in exactly one piece.

    ``start`` and ``length`` locate the piece in its document of ``doc_tokens`` tokens;
    ``sequence_id`` and ``offset`` locate it in its sequence. ``ids`` holds its token ids as
    little-endian 32-bit integers.

    Null or empty text produces only the end token. Duplicate rows are packed once per occurrence.
    Equal-length pieces are processed in input order, so the result is deterministic for a given
    partitioning. The package's rules for malformed input apply.
    """
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_file)
    row_id = monotonically_increasing_id().alias("row")
    return corpus.map_batches(
        docs.select(
            row_id, col("doc_id").cast("long"), corpus.to_utf8_bytes().alias("text")
        ),
        partial(_pack_partition, tokenizer=tokenizer, settings=settings),
        ", ".join(map(" ".join, _PIECE_COLUMNS.items())),
    )


def _pad_sequences(packed: pa.Array, capacity: int, pad_id: int) -> corpus.Columns:
    data, offsets = texts.flatten(packed)
    padded = np.full((len(packed), capacity), pad_id, np.int32)
    padded[np.arange(capacity) < np.diff(offsets)[:, None] // _ID_BYTES] = data.view(
        "<u4"
    )
    return {"input_ids": list(padded)}


def assemble_sequences(
    pieces: DataFrame, pad_id: int = 0, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Return each sequence's padded ``input_ids``, with ``piece_lengths`` for attention masking."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return corpus.with_arrow_columns(
        sequences,
        partial(_pad_sequences, capacity=settings.capacity, pad_id=pad_id),
        [concatenated_ids],
        "input_ids array<int>",
    ).select("sequence_id", "input_ids", col("pieces.length").alias("piece_lengths"))
