"""Encode full texts to token ids using a tokenizer file from the ``tokenizers`` library."""

import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, concat, lit, make_valid_utf8
from tokenizers import Tokenizer

from starwake.llm.batches import chunk_ranges, counts_to_offsets

# Approximate size limit of each worker's word-to-ids cache, enough for over a million words.
_WORD_CACHE_BYTES = 1 << 25
_WORD_CHUNK_BYTES = 1 << 22

# Uncached words are encoded in batches of this size, separated by a rare single-token delimiter.
_WORDS_PER_CALL = 200
_WORD_DELIMITER = "^"

_PROBE_TEXT = " It's  12\t34,\n\nSEE: http://a.b/c-d\r\n(the)\vcafé\f. . s!! "


def _normalize_texts(texts: pa.Array, reserved_tokens: list[bytes]) -> pa.Array:
    """Lowercase ASCII letters and separate them from trailing punctuation to reduce the number of distinct words.

    Letters that may precede a combining mark are left unchanged. If any of ``reserved_tokens`` occurs, the whole batch
    is left unchanged.
    """
    encoded = texts.cast(pa.large_binary()).to_pylist()
    joined = b" ".join([*encoded, b""])
    if any(map(joined.lower().__contains__, reserved_tokens)):
        return texts.cast(pa.large_string())
    data = np.frombuffer(joined, np.uint8).copy()
    offsets = counts_to_offsets([len(text) + 1 for text in encoded])
    is_letter = (data[:-1] | 0x20) - ord("a") < 26
    next_byte = data[1:]
    data[:-1] |= (is_letter & (next_byte < 0x80)).view(np.uint8) << 5
    split_points = (
        np.flatnonzero(is_letter & (next_byte >= ord("!")) & (next_byte <= ord("/")))
        + 1
    )
    buffers = offsets + np.searchsorted(split_points, offsets), np.insert(
        data, split_points, ord(" ")
    )
    return pa.LargeStringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))


class _Encoder:
    """Encodes texts to packed token ids.

    If the tokenizer ignores whitespace and case and splits on punctuation, a text's ids are the concatenation of its
    words' ids. Each distinct word is then encoded only once, which is several times faster. Probe texts check for this
    property, and other tokenizers fall back to encoding full texts.
    """

    def __init__(self, definition: str, id_type: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._id_type = id_type
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._reserved, self._mark = [
            token.encode().lower() for token in added_tokens
        ], self._ids(_WORD_DELIMITER)
        self._known = pa.record_batch(
            {"word": pa.array([], pa.large_string()), "ids": pa.array([], pa.binary())}
        )
        probes = [pa.array([_PROBE_TEXT]), pa.array([" ".join(added_tokens)])]
        self._by_word = len(self._mark) == 1 and all(
            self._whole(p) == self._word_by_word(p) for p in probes
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids, packed into one binary value."""
        return self._word_by_word(texts) if self._by_word else self._whole(texts)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            self._id_type,
        )

    def _each(self, words: list[str]) -> Iterator[bytes]:
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            ids = self._ids(f" {_WORD_DELIMITER} ".join(batch))
            splits, packed, width = (
                np.flatnonzero(ids == self._mark).tolist(),
                ids.tobytes(),
                ids.itemsize,
            )
            if len(splits) == len(batch) - 1:
                yield from (
                    packed[(prev + 1) * width : end * width]
                    for prev, end in pairwise([-1, *splits, len(ids)])
                )
            else:
                yield from (self._ids(word).tobytes() for word in batch)

    def _word_ids(self, words: pa.Array) -> pa.Array:
        positions = pc.index_in(self._known["word"], value_set=words)
        cached = positions.drop_null().to_numpy()
        new = np.delete(np.arange(len(words)), cached)
        new_ids = pa.array(self._each(words.take(new).to_pylist()), pa.binary())
        ids = pa.concat_arrays(
            [self._known["ids"].filter(positions.is_valid()), new_ids]
        )
        if self._known.nbytes < _WORD_CACHE_BYTES:
            self._known = pa.concat_batches(
                [
                    self._known,
                    pa.record_batch({"word": words.take(new), "ids": new_ids}),
                ]
            )
        return ids.take(np.argsort(np.concatenate([cached, new])))

    def _whole(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._ids(text).tobytes() for text in texts.to_pylist()], pa.binary()
        )

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(_normalize_texts(texts, self._reserved))
        words = word_lists.values.dictionary_encode()
        ids = self._word_ids(words.dictionary).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), pa.scalar(b"")
        )


class DocumentTokenizer:
    """Tokenizes documents and appends an end-of-document id. Only the driver needs the tokenizer file.

    ``id_type`` is the narrowest little-endian NumPy dtype that holds every id.
    """

    def __init__(self, tokenizer_path: str, end_id: int):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._end_id = end_id
        max_id = max(end_id, *Tokenizer.from_str(self._definition).get_vocab().values())
        self.id_type = "<u2" if max_id < 1 << 16 else "<u4"

    def of(self, spark: SparkSession, text: Column) -> Column:
        """Encode ``text`` to binary ids, adding no special tokens except the end id. Null is treated as empty."""
        id_type = self.id_type
        end_bytes = np.array([self._end_id], self.id_type).tobytes()
        # Python workers reuse broadcast values across tasks, which preserves the encoder and its word cache.
        state = spark.sparkContext.broadcast({"definition": self._definition})

        @arrow_udf("binary")
        def encode_texts(texts: pa.Array) -> pa.Array:
            if "encoder" not in state.value:
                state.value["encoder"] = _Encoder(state.value["definition"], id_type)
            chunks = [
                state.value["encoder"].encode(texts[rows])
                for rows in chunk_ranges(texts, _WORD_CHUNK_BYTES)
            ]
            return pa.chunked_array(chunks, pa.binary()).combine_chunks()

        return concat(
            encode_texts(coalesce(make_valid_utf8(text), lit(""))), lit(end_bytes)
        )
