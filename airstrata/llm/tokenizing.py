"""Text encoding with a ``tokenizers`` definition, caching the token ids of common words."""

import json
import re
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_WORDS_PER_CALL = 256
_MAX_CACHED_WORD_BYTES = 48
_ENCODED_SCHEMA = pa.schema({"word": pa.large_binary(), "ids": pa.large_binary()})
# Words that start with a space or newline and do not end in whitespace keep their boundaries when concatenated.
_JOINABLE_PATTERN = r"(?s)^[ \n].*[^\t-\r\x1c-\x1f\x85\p{Z}]$"


def _byte_table(pattern: bytes) -> bytes:
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


_BREAKS = _byte_table(rb"[ \n.,;:!?]")
_LETTERS = _byte_table(rb"[A-Za-z]")
# UTF-8 lead bytes of one-, two- and three-byte characters that cannot be whitespace.
_NON_SPACE_LEAD_BYTE_TABLES = [
    _byte_table(rb"[!-~]"),
    _byte_table(rb"[\xc3-\xdf]"),
    _byte_table(rb"[\xe0\xe4-\xef]"),
]


def token_id_dtype(definition: str) -> str:
    """Return the narrowest little-endian NumPy dtype (16 or 32 bits) that fits all of a tokenizer's ids."""
    return (
        "<u2"
        if max(Tokenizer.from_str(definition).get_vocab().values()) < 1 << 16
        else "<u4"
    )


def _is_byte_level_bpe(definition: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, whose tokens never cross a ``_word_breaks`` boundary."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            re.fullmatch(r"<[\w|/]+>", token["content"], re.ASCII)
            and not token["lstrip"]
            and not token["rstrip"]
            for token in definition.get("added_tokens", [])
        )
    )


def _word_breaks(data: bytes) -> np.ndarray:
    """Return the byte offsets where a space or newline follows non-whitespace, or punctuation follows a letter."""
    byte_values = np.frombuffer(data, np.uint8)
    offsets = np.flatnonzero(np.frombuffer(data.translate(_BREAKS), bool))
    preceding = [
        byte_values.take(offsets - distance, mode="clip") for distance in (1, 2, 3)
    ]
    follows_non_space = np.any(
        [
            np.frombuffer(table, bool)[lead_bytes]
            for table, lead_bytes in zip(_NON_SPACE_LEAD_BYTE_TABLES, preceding)
        ],
        axis=0,
    )
    return offsets[
        np.where(
            byte_values[offsets] <= ord(" "),
            follows_non_space,
            np.frombuffer(_LETTERS, bool)[preceding[0]],
        )
    ]


def _split_at_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of ``data`` between consecutive 64-bit ``offsets``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


class Encoder:
    """Produces exactly the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, packed as ``dtype``.

    For byte-level BPE, it caches the ids of about ``remembered_words`` words and tokenizes only cache misses.
    Other tokenizers encode whole texts. Truncation and padding are disabled. With ``plain_specials``, special
    tokens that appear in a text are encoded as ordinary text.
    """

    def __init__(
        self,
        definition: str,
        dtype: str,
        plain_specials: bool,
        remembered_words: int = 800_000,
    ) -> None:
        self._by_word = _is_byte_level_bpe(json.loads(definition))
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = plain_specials
        self._dtype = np.dtype(dtype)
        self._capacity = remembered_words
        self._known = pa.record_batch([[], []], schema=_ENCODED_SCHEMA)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the packed token ids of each UTF-8 text. Invalid bytes become the replacement character."""
        texts = [text.decode(errors="replace").encode() for text in texts]
        if not self._by_word:
            return [self._ids(text).tobytes() for text in texts]
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        word_offsets = np.sort(
            np.concatenate([_word_breaks(data), text_offsets]), kind="stable"
        )
        words = _split_at_offsets(data, word_offsets).dictionary_encode()
        ids = self._look_up(words.dictionary)
        _, id_offsets, packed_ids = ids.take(words.indices).buffers()
        output_offsets = np.frombuffer(id_offsets, np.int64)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return [
            packed_ids[start:end].to_pybytes()
            for start, end in pairwise(output_offsets.tolist())
        ]

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the packed ids of distinct ``words``. Only they go into a hash table; the cache is the probe side."""
        if len(self._known) > self._capacity:
            # Evict the newest entries: common words tend to be cached first.
            self._known = self._known.slice(0, self._capacity * 3 // 4)
        cache_hits = self._known.filter(pc.is_in(self._known["word"], words))
        new_entries = self._encode_words(
            words.filter(pc.invert(pc.is_in(words, cache_hits["word"])))
        )
        is_cacheable = pc.less_equal(
            pc.binary_length(new_entries["word"]), _MAX_CACHED_WORD_BYTES
        )
        self._known = pa.concat_batches([self._known, new_entries.filter(is_cacheable)])
        encoded = pa.concat_batches([cache_hits, new_entries])
        return encoded["ids"].take(pc.index_in(words, encoded["word"]))

    def _encode_words(self, words: pa.Array) -> pa.RecordBatch:
        """Return each ``word`` with its ``ids``. Joinable words are encoded in batches, then split by byte length."""
        is_joinable = pc.match_substring_regex(
            words.view(pa.large_string()), _JOINABLE_PATTERN
        )
        joinable_words = words.filter(is_joinable)
        standalone_words = words.filter(pc.invert(is_joinable))
        word_offsets = np.cumulative_sum(
            pc.binary_length(joinable_words).to_numpy(), include_initial=True
        )
        texts = _split_at_offsets(
            joinable_words.buffers()[2],
            np.append(word_offsets[::_WORDS_PER_CALL], word_offsets[-1]),
        )
        ids = np.concatenate([self._ids(text) for text in texts.to_pylist()])
        id_offsets = (
            np.searchsorted(self._token_bytes[ids].cumsum(), word_offsets, side="right")
            * self._dtype.itemsize
        )
        standalone_ids = [
            self._ids(word).tobytes() for word in standalone_words.to_pylist()
        ]
        batch_columns = (
            [joinable_words, _split_at_offsets(ids.tobytes(), id_offsets)],
            [standalone_words, standalone_ids],
        )
        return pa.concat_batches(
            [
                pa.record_batch(columns, schema=_ENCODED_SCHEMA)
                for columns in batch_columns
            ]
        )

    def _ids(self, text: bytes) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast(
                [text.decode()], add_special_tokens=False
            )[0].ids,
            self._dtype,
        )
