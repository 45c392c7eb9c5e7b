"""Encode text to token ids using a `tokenizers` file, with a per-worker cache of encoded words.

Encoding word by word is several times faster than encoding whole texts, but is only correct for
some tokenizers. Each fast path is therefore validated on a probe text of edge cases first. If none
matches the tokenizer's own output, encoding falls back to whole texts.
"""

import os
import re
from array import array
from codecs import charmap_decode
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from quotemill.llm import arrays

MAX_CACHED_WORDS = 900_000
# Larger batches have a lower proportion of distinct words to encode.
BATCH_BYTES = 2_500_000
_MAX_CACHED_WORD_LENGTH = 48
_WORDS_PER_CALL = 512
_PROBE_TEXT = "It's 12,5  Über.\n\nNew\t \n it 'll;\r\n(x) of, The!? é, a.'s aNdOr b:c λόγος\v\f \n"

# Latin, Greek and Cyrillic letters that remain letters when lowercased, and word-ending punctuation.
_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ɏΑ-ΡΣ-ϵЀ-ҁ"
_PUNCTUATION = b".,!?;:#$%&*"
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+")
# The character class that must precede a byte for it to mark a word boundary.
_VISIBLE, _LETTER = 1, 2
_ENDS_AFTER = bytes(
    _LETTER if b in _PUNCTUATION else _VISIBLE * bytes([b]).isspace()
    for b in range(256)
)
# Byte-level tokenizers map printable Latin-1 bytes to themselves, and the rest to U+0100 onward.
_UNPRINTABLE = [
    byte for byte in range(256) if byte <= 0x20 or not chr(byte).isprintable()
]
_BYTE_LEVEL_ALPHABET = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


class _FastPaths(NamedTuple):
    """Tokenizer properties that enable faster encoding.

    `by_word`: no token crosses a word boundary. `plain`: an alphabetic word is a single byte-level
    input to the model. `loose`: whitespace is dropped and initial capitals are lowercased.
    """

    by_word: bool = False
    plain: bool = False
    loose: bool = False


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to `name` in `directory` (default: the TOKENIZER_DIR environment variable)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """A tokenizer broadcast to executors, so its file only needs to exist on the driver.

    No special tokens are added, and truncation and padding are disabled. Special tokens within a
    text are handled as configured in the tokenizer file. Invalid UTF-8 is decoded as U+FFFD.
    """

    def __init__(self, spark: SparkSession, path: str):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.shortcuts = _detect_fast_paths(tokenizer)
        # Workers reuse their copy of a broadcast across tasks, so this dict is a per-worker cache.
        self._shared = spark.sparkContext.broadcast((tokenizer, {}))

    @property
    def tokenizer(self) -> Tokenizer:
        return self._shared.value[0]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated uint32 token ids of all texts, and each text's offsets into them."""
        return _encode(texts, *self._shared.value, self.shortcuts)


def _detect_fast_paths(tokenizer: Tokenizer) -> _FastPaths:
    special_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = " x ".join(
        [*special_tokens, *map(str.capitalize, special_tokens), _PROBE_TEXT]
    )
    (expected,) = _encode_each(tokenizer, [probe])
    for n_enabled in range(
        len(_FastPaths._fields) if tokenizer.pre_tokenizer else 0, 0, -1
    ):
        fast_paths = _FastPaths(*[True] * n_enabled)
        if (
            _encode(pa.array([probe]), tokenizer, {}, fast_paths)[0].tobytes()
            == expected
        ):
            return fast_paths
    return _FastPaths()


def _encode(
    texts: pa.Array,
    tokenizer: Tokenizer,
    cache: dict[bytes, bytes],
    fast_paths: _FastPaths,
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.flatten_binary(texts)
    if fast_paths.loose:
        data = _normalize_bytes(data)
    boundaries = (
        _find_word_boundaries(data, offsets)
        if fast_paths.by_word
        else np.unique(offsets)
    )
    segments = arrays.to_binary_column(data, boundaries).dictionary_encode()
    distinct = segments.dictionary.to_numpy(zero_copy_only=False).tolist()

    encoded = list(map(cache.get, distinct))
    cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
    for start in range(0, len(cache_misses), _WORDS_PER_CALL):
        batch_indices = cache_misses[start : start + _WORDS_PER_CALL]
        words = [distinct[i].decode(errors="replace") for i in batch_indices]
        for i, ids in zip(batch_indices, _encode_words(tokenizer, words, fast_paths)):
            encoded[i] = ids
            if (
                len(distinct[i]) <= _MAX_CACHED_WORD_LENGTH
                and len(cache) < MAX_CACHED_WORDS
            ):
                cache[distinct[i]] = ids

    id_bytes, byte_offsets = arrays.flatten_binary(pa.array(encoded, pa.large_binary()))
    ids_by_segment = pa.LargeListArray.from_arrays(
        byte_offsets // 4, id_bytes.view(np.uint32)
    ).take(segments.indices)
    return (
        ids_by_segment.values.to_numpy(),
        ids_by_segment.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
    )


def _encode_words(
    tokenizer: Tokenizer, words: list[str], fast_paths: _FastPaths
) -> list[bytes]:
    """Like `_encode_each`, but alphabetic words skip pre-tokenization, which dominates the cost."""
    plain_indices = [
        i
        for i, word in enumerate(words)
        if fast_paths.plain and _PLAIN_WORD.fullmatch(word)
    ]
    joined = ",".join([words[i] for i in plain_indices])
    if fast_paths.loose:
        joined = joined.replace(" ", "")
    if tokenizer.normalizer:
        joined = tokenizer.normalizer.normalize_str(joined)
    byte_level_text, _ = charmap_decode(joined.encode(), "strict", _BYTE_LEVEL_ALPHABET)
    encoded = [None] * len(words)
    tokenize = tokenizer.model.tokenize
    for i, byte_level_word in zip(plain_indices, byte_level_text.split(",")):
        encoded[i] = array(
            "I", [token.id for token in tokenize(byte_level_word)]
        ).tobytes()
    fallback_indices = [i for i, ids in enumerate(encoded) if ids is None]
    for i, ids in zip(
        fallback_indices, _encode_each(tokenizer, [words[i] for i in fallback_indices])
    ):
        encoded[i] = ids
    return encoded


def _encode_each(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    encoding = tokenizer.encode(texts, is_pretokenized=True, add_special_tokens=False)
    ids = array("I", encoding.ids).tobytes()
    bounds = (
        4 * np.searchsorted(encoding.word_ids, np.arange(len(texts) + 1))
    ).tolist()
    return [ids[start:stop] for start, stop in zip(bounds, bounds[1:])]


def _normalize_bytes(data: np.ndarray) -> np.ndarray:
    """Convert whitespace to spaces and lowercase initial capitals, unless an accent may follow."""
    data = arrays.translate_bytes(data, bytes.maketrans(b"\t\n\v\f\r", b" " * 5)).copy()
    upper_indices = np.flatnonzero(data[1:-1] - np.uint8(ord("A")) < 26) + 1
    data[
        upper_indices[
            (data[upper_indices - 1] == ord(" ")) & (data[upper_indices + 1] < 0x80)
        ]
    ] |= 0x20
    return data


def _build_character_classes() -> np.ndarray:
    """Build a lookup table of whether a byte pair ends a letter or another visible character."""
    classes = np.zeros((256, 256), np.uint8)
    for character in map(chr, [*range(0x21, 0x7F), *range(0xC0, 0x800)]):
        classes[..., *character.encode()] = (
            _LETTER if _PLAIN_WORD.match(character) else _VISIBLE
        )
    return classes


_CHARACTER_CLASSES = _build_character_classes()


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus those where whitespace or punctuation definitely ends a word."""
    required_class = arrays.translate_bytes(data, _ENDS_AFTER)
    candidates = np.flatnonzero(required_class[2:] > 0) + 2
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = (
        _CHARACTER_CLASSES[data[candidates - 2], data[candidates - 1]]
        >= required_class[candidates]
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
