"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from holdfast.llm.arrays import chunk_batches
from holdfast.llm.frames import map_texts

_TOKEN_ID_DTYPE = np.dtype("<u4")
# These limits bound worker memory: the word cache takes about 50 MB, and a tokenizer call 1 KB per word.
_KNOWN_WORDS, _WORDS_PER_CALL = 340_000, 4096


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into pieces of ``capacity`` tokens; the first may be shorter.

    Returns the id column, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``,
    ``ids_crc32`` (over little-endian 32-bit ids) and, if ``with_ids`` is set, ``ids``. Null or empty text yields one
    piece containing only ``end_id``. Rows are processed independently regardless of id, and other columns are ignored.
    ``tokenizer_file`` uses the ``tokenizers`` package format and only needs to be readable on the driver.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    # Workers reuse their copy of a broadcast variable, so the word cache persists across tasks.
    word_cache = docs.sparkSession.sparkContext.broadcast({})

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in chunk_batches(batches, "text"):
            encoder = encoder or Encoder(tokenizer_json.value, word_cache.value)
            pieces = []
            for row_index, text_ids in enumerate(encoder.encode(batch["text"])):
                ids = np.append(text_ids, end_id).astype(_TOKEN_ID_DTYPE)
                offsets = [
                    0,
                    *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity),
                ]
                pieces += [
                    (row_index, n, start, ids[start:end])
                    for n, (start, end) in enumerate(pairwise(offsets))
                ]
            row_indices, piece_indices, starts, token_ids = zip(*pieces)
            columns = {
                "id": batch["id"].take(pa.array(row_indices)),
                "piece": pa.array(piece_indices, pa.int32()),
                "start": pa.array(starts, pa.int64()),
                "length": pa.array(map(len, token_ids), pa.int64()),
                "ids_crc32": pa.array(map(zlib.crc32, token_ids), pa.int64()),
            }
            if with_ids:
                columns["ids"] = pa.array(
                    [ids.astype(np.int32) for ids in token_ids], pa.list_(pa.int32())
                )
            yield pa.record_batch(columns)

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    piece_ddl = "piece int, start long, length long, ids_crc32 long" + (
        ", ids array<int>" if with_ids else ""
    )
    schema = StructType([texts.schema["id"], *StructType.fromDDL(piece_ddl)])
    return map_texts(texts, tokenize_batches, schema).withColumnRenamed("id", id_column)


class Encoder:
    """Encodes texts as token ids without adding special tokens, truncating or padding.

    Byte-level tokenizers never merge across word boundaries, so texts are split into words and each distinct
    word is encoded once. This gives the same ids several times faster. Other tokenizers encode whole texts.
    """

    def __init__(
        self, tokenizer_json: str, word_cache: dict[str, bytes] | None = None
    ) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_at_words(json.loads(tokenizer_json))
        self._known = {} if word_cache is None else word_cache

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        texts = texts.fill_null("").cast(pa.large_string())
        if not self._by_word:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return [np.array(encoding.ids, _TOKEN_ID_DTYPE) for encoding in encodings]
        text_offsets, text_bytes = _get_offsets_and_bytes(texts)
        is_boundary = _word_starts(text_bytes)
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(text_bytes)
        )
        encoded = words.dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        id_offsets, ids = _get_offsets_and_bytes(
            pa.array(self._ids_of(vocabulary), pa.large_binary()).take(encoded.indices)
        )
        return [
            ids[start:end].view(_TOKEN_ID_DTYPE)
            for start, end in pairwise(id_offsets[offsets.searchsorted(text_offsets)])
        ]

    def _ids_of(self, words: list[str]) -> list[bytes]:
        token_ids = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(token_ids) if ids is None]
        # Frequent words tend to be cached first, so only clear a full cache when the vocabulary shifts.
        if len(self._known) >= _KNOWN_WORDS and len(cache_misses) > max(
            len(words) / 2, _WORDS_PER_CALL
        ):
            self._known.clear()
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            uncached_words = [words[index] for index in indices]
            encoded = self._encode_each(uncached_words)
            for index, ids in zip(indices, encoded):
                token_ids[index] = ids
            if len(self._known) < _KNOWN_WORDS:
                self._known.update(zip(uncached_words, encoded))
        return token_ids

    def _encode_each(self, words: list[str]) -> list[bytes]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, _TOKEN_ID_DTYPE).tobytes()
        offsets = (
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
            * _TOKEN_ID_DTYPE.itemsize
        )
        return [ids[start:end] for start, end in pairwise(offsets.tolist())]


def _splits_at_words(config: dict) -> bool:
    """Return whether the tokenizer uses only the standard byte-level split and added tokens like ``<|name|>``."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and all(
            re.fullmatch(r"<[\w|/]+>", token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config.get("added_tokens", [])
        )
    )


def _bytes_matching(pattern: bytes) -> np.ndarray:
    return np.array(
        [bool(re.fullmatch(pattern, bytes([value]))) for value in range(256)]
    )


# Leading bytes of characters that cannot be whitespace or start a special token.
_OPENS_WORD = _bytes_matching(rb"[!-;=-~\xc3-\xe0\xe4-\xf4]")
_IS_VISIBLE = _bytes_matching(rb"[!-~]")
_IS_LETTER = _bytes_matching(rb"[A-Za-z]")


def _word_starts(text_bytes: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed byte-level split points, with one entry per UTF-8 byte offset including the end."""
    starts = np.zeros(len(text_bytes) + 1, bool)
    inner_bytes = text_bytes[1:-1]
    spaces = np.flatnonzero(inner_bytes == ord(" ")) + 1
    starts[spaces] = _OPENS_WORD[text_bytes[spaces + 1]]
    newlines = np.flatnonzero(inner_bytes == ord("\n")) + 1
    starts[newlines] = _IS_VISIBLE[text_bytes[newlines - 1]]
    punctuation = (
        np.flatnonzero((inner_bytes == ord(".")) | (inner_bytes == ord(","))) + 1
    )
    starts[punctuation] = _IS_LETTER[text_bytes[punctuation - 1]]
    return starts


def _get_offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and concatenated bytes of an Arrow ``large_string`` or ``large_binary`` array."""
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
    )
