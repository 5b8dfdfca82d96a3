"""Encode texts as token ids with ``tokenizers``, caching the ids of each distinct word."""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from candlewick.llm.arrays import lengths_to_offsets, utf8_bytes

# Maximum words cached per worker, at about 40 bytes each. Once the cache is full, other words are re-encoded per call.
_WORD_CACHE_SIZE = 1_500_000

# Byte classes. _IS_NON_WHITESPACE excludes bytes that can start Unicode whitespace or a special token like <|endoftext|>.
_BYTES = np.arange(256)
_IS_NON_WHITESPACE = ((_BYTES > 0x20) & (_BYTES < 0x7F)) | (
    (_BYTES > 0xC2) & ((_BYTES < 0xE1) | (_BYTES > 0xE3))
)
_IS_NON_WHITESPACE[ord("<")] = False
_IS_LETTER = ((_BYTES | 0x20) >= ord("a")) & ((_BYTES | 0x20) <= ord("z"))
_PUNCTUATION = ".,;:!?)*&%$#"
_IS_PUNCTUATION = np.isin(_BYTES, list(_PUNCTUATION.encode()))

# ASCII and Latin-1 letters, which normalisers process one character at a time.
_PLAIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)
_PLAIN_WORD = re.compile(f" ?[{_PLAIN_LETTERS}]+")

# Covers every type of split boundary. Used to check whether a tokenizer merges tokens across any of them.
_PROBE_TEXT = "It's the end of  the line.\nAnd so, on\n\nto été 12 345.\r\nOf the\t(last) one,\n  at last... "


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class Encoder:
    """Encodes documents without special tokens and appends ``end_id``. Only the driver needs the tokenizer file.

    Byte-level tokenizers pre-tokenise at word boundaries and never merge across them. For these, texts are split at
    those boundaries and each distinct word is encoded once per worker. Other tokenizers encode whole texts.
    """

    # Every call scans the whole word cache, so callers should batch this many bytes of text per call.
    SLICE_BYTES = 1 << 22

    def __init__(self, spark: SparkSession, path: str, end_id: int) -> None:
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        tokenizer = _load_tokenizer(tokenizer_json)
        self.end_id = end_id
        self.largest_id = max(*tokenizer.get_vocab().values(), end_id)
        self.sha256 = hashlib.sha256(tokenizer_json.encode()).hexdigest()
        self._by_word = _splits_at_words(tokenizer_json, tokenizer)
        # Workers retain a broadcast value and any changes to it across tasks, so it also serves as a per-worker cache.
        self._memory = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts in one flat array, and the offsets of the text boundaries."""
        words, word_offsets = (
            _split_into_words(texts)
            if self._by_word
            else (texts, np.arange(len(texts) + 1))
        )
        words = words.dictionary_encode()
        encoded = (
            self._recall(words.dictionary)
            if self._by_word
            else self._look_up(words.dictionary)
        )
        encoded = encoded.take(words.indices)
        offsets = lengths_to_offsets(pc.list_value_length(encoded).to_numpy())[
            word_offsets
        ]
        return np.insert(
            encoded.flatten().to_numpy(), offsets[1:], self.end_id
        ), offsets + np.arange(len(offsets))

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words from the worker's cache, encoding any cache misses."""
        cache = self._memory.value
        cached_words, cached_ids = cache.get("known") or (
            words[:0],
            self._look_up(words[:0]),
        )
        word_indices = pc.index_in(cached_words, words).fill_null(len(words)).to_numpy()
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[word_indices] = np.arange(len(word_indices))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(cached_words) + np.arange(len(misses))
        cached_words = pa.concat_arrays([cached_words, words.take(misses)])
        cached_ids = pa.concat_arrays([cached_ids, self._look_up(words.take(misses))])
        cache["known"] = cached_words[:_WORD_CACHE_SIZE], cached_ids[:_WORD_CACHE_SIZE]
        return cached_ids.take(cache_indices[:-1])

    def _look_up(self, words: pa.Array) -> pa.Array:
        cache = self._memory.value
        if "tokenizer" not in cache:
            cache["tokenizer"] = _load_tokenizer(cache["definition"])
            cache["spelling"] = (
                _build_translation_table(cache["tokenizer"]) if self._by_word else None
            )
        tokenizer = cache["tokenizer"]
        translation_table = cache["spelling"]
        model_tokenize = tokenizer.model.tokenize
        ids, offsets = array("I"), array("i", [0])
        for word in words.to_numpy(zero_copy_only=False):
            if translation_table and _PLAIN_WORD.fullmatch(word):
                ids.extend(
                    [
                        token.id
                        for token in model_tokenize(word.translate(translation_table))
                    ]
                )
            else:
                ids.extend(_encode_text(tokenizer, word))
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    # Spark allocates one core per task, but by default the library starts a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _build_translation_table(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Build a character map that normalises and pre-tokenises plain words, or return None if the tokenizer splits them.

    The table lets most words be passed directly to the model, which takes a third of the time of a full encode call.
    """

    def pre_tokenize(text: str) -> list[str]:
        normalised = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            pre_token
            for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
        ]

    table = {ord(letter): "".join(pre_tokenize(letter)) for letter in _PLAIN_LETTERS}
    table[ord(" ")] = "".join(pre_tokenize(" a")).removesuffix(table[ord("a")])
    probe_words = _PLAIN_LETTERS, " " + _PLAIN_LETTERS[::-1]
    return (
        table
        if all(pre_tokenize(word) == [word.translate(table)] for word in probe_words)
        else None
    )


def _splits_at_words(tokenizer_json: str, tokenizer: Tokenizer) -> bool:
    config = json.loads(tokenizer_json)
    if "ByteLevel" not in json.dumps(config["pre_tokenizer"]):
        return False
    for token in config["added_tokens"]:
        if (
            token["lstrip"]
            or token["rstrip"]
            or not re.fullmatch(rf"<[^\s{_PUNCTUATION}]*", token["content"])
        ):
            return False
    words = _split_into_words(pa.array([_PROBE_TEXT]))[0].to_pylist()
    return [
        token for word in words for token in _encode_text(tokenizer, word)
    ] == _encode_text(tokenizer, _PROBE_TEXT)


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a zero-copy array of all words, and the index of each text's first word followed by the total word count.

    Splits before a space that precedes a word, on both sides of a newline that precedes a word, and between an ASCII
    letter and a following punctuation mark.
    """
    data, text_offsets = utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    seps = np.flatnonzero(
        ((data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))) & ~is_boundary[1:-1]
    )
    seps = seps[_IS_NON_WHITESPACE[data[seps + 1]]]
    candidates = 1 + np.flatnonzero((data[1:] > ord(" ")) & (data[1:] < ord("A")))
    for positions in (
        seps,
        seps[data[seps] == ord("\n")] + 1,
        candidates[
            _IS_PUNCTUATION[data[candidates]] & _IS_LETTER[data[candidates - 1]]
        ],
    ):
        is_boundary[positions] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, text_offsets)
