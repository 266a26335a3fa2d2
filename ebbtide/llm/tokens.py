"""Tokenization of full texts into token ids, using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from ebbtide.llm.batches import (
    to_binary_array,
    lengths_to_bounds,
    split_into_chunks,
    to_byte_buffer,
    broadcast_with_worker_cache,
    make_text_udf,
)

_CHUNK_BYTES = 6 << 20
_ENCODE_BYTES = 1 << 16
_CACHE_BYTES = 32 << 20
_SHORT_WORD_BYTES = 100

# The pre-tokenization regex that byte-level tokenizers apply before BPE merges.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to themselves in a byte-level vocabulary. The rest map, in order, to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# A space or newline, then non-whitespace characters that are classified the same in every Unicode version in use.
_PLAIN_WORD_PATTERN = r"^[ \n][\x{21}-\x{7E}\x{A1}-\x{52F}]+$"


def tokenize_column(
    spark: SparkSession, text: Column, tokenizer_file: str | os.PathLike, end_id: int
) -> tuple[Column, np.dtype]:
    """Return a binary column of each text's token ids followed by ``end_id``, and the little-endian dtype of the ids.

    No special tokens are added. The tokenizer file is read on the driver, so executors don't need access to it.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    id_type = np.dtype(
        "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else "<u4"
    )
    encoder_cls = (
        WordEncoder
        if _is_plain_byte_level(json.loads(tokenizer_json), tokenizer)
        else TextEncoder
    )
    get_encoder = broadcast_with_worker_cache(
        spark, encoder_cls, tokenizer_json, id_type
    )
    end_id_bytes = np.array([end_id], id_type).tobytes()

    def encode(texts: pa.Array) -> pa.Array:
        return pc.binary_join_element_wise(
            get_encoder().encode(texts), end_id_bytes, b""
        )

    return make_text_udf(encode, "binary", _CHUNK_BYTES)(text), id_type


class TextEncoder:
    """Encodes full texts directly with the tokenizer."""

    def __init__(self, tokenizer_json: str, id_type: np.dtype) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = id_type

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text as a single binary value."""
        encoded_chunks = []
        for chunk in split_into_chunks(texts, _ENCODE_BYTES):
            encoding = self._tokenizer.encode(
                texts[chunk].to_pylist(), is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoding.word_ids, np.int64),
                minlength=chunk.stop - chunk.start,
            )
            encoded_chunks.append(
                to_binary_array(
                    np.array(encoding.ids, self._id_type), lengths_to_bounds(lengths)
                )
            )
        return pa.concat_arrays(encoded_chunks)


class WordEncoder(TextEncoder):
    """Produces the same ids as :class:`TextEncoder` several times faster, for plain byte-level BPE.

    Such a tokenizer never merges across a boundary where whitespace follows non-whitespace, so texts are split there
    and each distinct word is encoded once. Previously seen words are kept in a size-bounded cache. On a cache miss,
    plain words are encoded by ``tiktoken`` using the tokenizer's vocabulary; all others fall back to the tokenizer.
    """

    def __init__(self, tokenizer_json: str, id_type: np.dtype) -> None:
        super().__init__(tokenizer_json, id_type)
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        unprintable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        byte_decoder = {0x100 + i: byte for i, byte in enumerate(unprintable_bytes)}
        vocabulary = {
            token: id_
            for token, id_ in self._tokenizer.get_vocab().items()
            if token not in self._added
        }
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): id_
            for token, id_ in vocabulary.items()
        }
        self._merger = tiktoken.Encoding(
            "words",
            pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._token_bytes = np.bincount(
            list(ranks.values()), list(map(len, ranks))
        ).astype(np.int64)
        self._words = self._word_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        data, text_bounds = to_byte_buffer(texts)
        word_bounds = _find_word_bounds(data, text_bounds)
        words = to_binary_array(data, word_bounds).dictionary_encode()
        ids, id_bounds = to_byte_buffer(
            self._recall(words.dictionary).take(words.indices)
        )
        return to_binary_array(
            ids, id_bounds[np.searchsorted(word_bounds, text_bounds)]
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words in the cache, encoding and caching any misses first."""
        if self._words.nbytes + self._word_ids.nbytes > _CACHE_BYTES:
            # Frequent words tend to be seen early, so evict the newer half of the cache.
            self._words, self._word_ids = (
                cache[: len(cache) // 2] for cache in (self._words, self._word_ids)
            )
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = self._are_plain(words.take(misses).cast(pa.string()))
        plain_words = words.take(misses[is_plain])
        fallback_words = words.take(misses[~is_plain])
        cache_indices[np.concatenate([misses[is_plain], misses[~is_plain]])] = len(
            self._words
        ) + np.arange(len(misses))
        new_ids = [
            self._merge(plain_words),
            super().encode(fallback_words.cast(pa.string())),
        ]
        self._words = pa.concat_arrays([self._words, plain_words, fallback_words])
        self._word_ids = pa.concat_arrays([self._word_ids, *new_ids])
        return self._word_ids.take(cache_indices)

    def _are_plain(self, words: pa.Array) -> np.ndarray:
        is_short = pc.less_equal(pc.binary_length(words), _SHORT_WORD_BYTES)
        is_plain = pc.and_(
            is_short, pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        )
        for token in self._added:
            is_plain = pc.and_not(is_plain, pc.match_substring(words, token))
        return is_plain.to_numpy(zero_copy_only=False)

    def _merge(self, plain_words: pa.Array) -> pa.Array:
        """Encode the words as one concatenated text, then split the ids per word by byte offset."""
        data, bounds = to_byte_buffer(plain_words)
        ids = self._merger.encode_to_numpy(data.tobytes().decode()).astype(
            self._id_type
        )
        return to_binary_array(
            ids, np.searchsorted(lengths_to_bounds(self._token_bytes[ids]), bounds)
        )


def _is_plain_byte_level(config: dict, tokenizer: Tokenizer) -> bool:
    """Check that words are encoded independently, ids follow merge order, and every token is reachable by merges."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    if (pre_tokenizer.get("type"), model.get("type")) != (
        "ByteLevel",
        "BPE",
    ) or not pre_tokenizer.get("use_regex", True):
        return False
    unsupported_options = [config["normalizer"], pre_tokenizer["add_prefix_space"]]
    unsupported_options += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported_options += [
        token["lstrip"] or token["rstrip"] or any(map(str.isspace, token["content"]))
        for token in added_tokens
    ]
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    return (
        not any(unsupported_options)
        and len(model["vocab"].keys() - {token["content"] for token in added_tokens})
        == 256 + len(merged_tokens)
        and all(
            [part.id for part in tokenizer.model.tokenize(token)] == [256 + rank]
            for rank, token in enumerate(merged_tokens)
        )
    )


def _find_word_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the text boundaries plus the offsets of spaces and newlines guaranteed to follow non-whitespace."""
    separators = np.flatnonzero((data[3:] == ord(" ")) | (data[3:] == ord("\n"))) + 3
    # In UTF-8, non-ASCII whitespace is two bytes starting with 0xC2, or three starting with 0xE1, 0xE2 or 0xE3.
    may_follow_space = (
        (data[separators - 1] <= ord(" "))
        | (data[separators - 2] == 0xC2)
        | (data[separators - 3] - np.uint8(0xE1) < 3)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[separators[~may_follow_space]] = True
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)
