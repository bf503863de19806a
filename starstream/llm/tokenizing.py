"""Batch text tokenization that encodes each distinct word only once."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from starstream.llm import arrays, texts

_REMEMBERED_BYTES = 48 * 2**20
_BYTES_PER_CALL = 2**11

# UTF-8 lead bytes of non-ASCII whitespace, keyed by the character's length in bytes.
_WHITESPACE_LEAD_BYTES = {2: b"\xc2", 3: b"\xe1\xe2\xe3"}


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _follows_non_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a mask of the positions whose preceding character is definitely not whitespace."""
    mask = data.take(positions - 1, mode="clip") > 0x20
    for length, lead_bytes in _WHITESPACE_LEAD_BYTES.items():
        mask &= ~texts.byte_lookup_table(lead_bytes)[
            data.take(positions - length, mode="clip")
        ]
    return mask


class WordEncoder:
    """A byte-level BPE tokenizer with a bounded cache of encoded words.

    Byte-level BPE never merges a space with the preceding word. Text can therefore be split there
    into *words*, each with its leading space, whose concatenated ids equal those of the full text.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words = self._ids = pa.chunked_array([], pa.binary())

    def _ask_tokenizer(self, words: pa.Array) -> pa.Array:
        """Return each word's packed token ids, batching words that are safe to concatenate."""
        data, offsets = texts.flatten(words)
        starts = offsets[:-1]
        can_concat = (data[starts] == 0x20) & _follows_non_whitespace(data, starts)
        chunk_offsets = np.append(
            starts[~can_concat | arrays.run_start_mask(starts // _BYTES_PER_CALL)],
            len(data),
        )
        ids = [np.zeros(0, "<u4")]
        for chunk in (
            texts.binary_array(data, chunk_offsets).view(pa.string()).to_pylist()
        ):
            (encoded,) = self._tokenizer.encode_batch_fast(
                [chunk], add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, "<u4"))
        ids = np.concatenate(ids)
        token_offsets = arrays.lengths_to_offsets(self._token_bytes[ids])
        return texts.binary_array(ids, np.searchsorted(token_offsets, offsets))

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return packed token ids for distinct ``words``. A full cache is reset to these words."""
        match_indices = pc.index_in(self._words, value_set=words)
        cached_indices = match_indices.drop_null().to_numpy()
        is_new = np.ones(len(words), bool)
        is_new[cached_indices] = False
        new_words = words.filter(is_new)
        new_ids = self._ask_tokenizer(new_words)
        ids = pa.concat_arrays(
            [*self._ids.filter(match_indices.is_valid()).chunks, new_ids]
        )
        ids = ids.take(
            arrays.stable_argsort(
                np.concatenate([cached_indices, np.flatnonzero(is_new)])
            )
        )

        self._words = pa.chunked_array([*self._words.chunks, new_words])
        self._ids = pa.chunked_array([*self._ids.chunks, new_ids])
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._words, self._ids = pa.chunked_array([words]), pa.chunked_array([ids])
        return ids

    def encode(self, documents: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets that group them by document."""
        data, offsets = texts.flatten(documents)
        spaces = np.flatnonzero(data == 0x20)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[_follows_non_whitespace(data, spaces)]] = is_boundary[
            offsets
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        words = texts.binary_array(data, boundaries).dictionary_encode()
        packed_ids, word_offsets = texts.flatten(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            packed_ids.view("<u4"),
            word_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )


class BroadcastTokenizer:
    """A tokenizer definition that is loaded on the driver and broadcast to the executors."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        definition = Path(path or default_tokenizer_file()).read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        if (
            any(config[step] for step in ("normalizer", "truncation", "padding"))
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(token["lstrip"] or token["rstrip"] for token in added_tokens)
            or any(
                " " in token["content"] or not token["content"].isascii()
                for token in added_tokens
            )
        ):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        self.size = 1 + max(
            [
                *config["model"]["vocab"].values(),
                *(token["id"] for token in added_tokens),
            ]
        )
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encoder(self) -> WordEncoder:
        """Return this worker's encoder, cached on the broadcast value for reuse across tasks."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = WordEncoder(worker_state["definition"])
        return worker_state["encoder"]
