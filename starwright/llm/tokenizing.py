"""Pre-tokenize texts into words and encode them as token ids, using a ``tokenizers`` file.

Words repeat heavily in a corpus, so texts are split into pieces that tokenize independently,
and each task caches the token ids of the distinct pieces.
"""

import hashlib
import json
import os
import re
from collections.abc import Callable
from functools import cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models

from starwright.llm.batches import strings_from_buffer, build_list_array, utf8_bytes

MAX_CACHED_PIECES = 800_000

# Each slice of texts is matched against the entire cache, so larger slices amortize the cost of a full cache.
CACHED_SLICE_SIZE = 2**22

# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
BYTE_TO_SYMBOL = {byte: 256 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)}
SYMBOL_TO_BYTE = {symbol: byte for byte, symbol in BYTE_TO_SYMBOL.items()}

# Steps and patterns of the two supported tokenizer families: one preserves whitespace and case, the other does not.
_SUPPORTED_PIPELINES = (
    ["ByteLevel"],
    ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"],
)
_SUPPORTED_PATTERNS = (
    r"\s+",
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
)

# Fast path: most pieces match this and are a single word in both families, so they can skip the pre-tokenizer.
_PLAIN_WORD = r"^ ?[A-Za-z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{ff}]+$"
_GAPS, _MARKS = b" \n", b'.,:;!?)"#$%&*'

WordEncoder = Callable[[pa.Array], pa.ListArray]


class TokenizerFile:
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file. Other types raise ``ValueError``."""

    def __init__(self, path: str):
        content = Path(path).read_text(encoding="utf-8")
        self.version = (
            f"{Path(path).stem}@{hashlib.sha256(content.encode()).hexdigest()[:12]}"
        )
        self.library = Tokenizer.from_str(content)
        self.spec = json.loads(content)
        self.added_tokens = {
            token["content"]: token["id"] for token in self.spec["added_tokens"]
        }
        if not _is_supported(self.spec):
            raise ValueError(
                "Only byte-level BPE tokenizers with the usual word patterns are supported"
            )


@cache
def open_tokenizer(name: str, folder: str | None = None) -> TokenizerFile:
    """Load a tokenizer file by name. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return TokenizerFile(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


class TextEncoder:
    """Encodes batches of texts, delegating individual words to ``encode_words``."""

    def __init__(self, tokenizer: TokenizerFile, encode_words: WordEncoder):
        self._encode_words = encode_words
        self._normalizer = tokenizer.library.normalizer
        self._pre_tokenizer = tokenizer.library.pre_tokenizer
        added_pattern = (
            "|".join(
                map(re.escape, sorted(tokenizer.added_tokens, key=len, reverse=True))
            )
            or "(?!)"
        )
        self._added = re.compile(f"({added_pattern})")
        self._added_tokens = pa.array(list(tokenizer.added_tokens), pa.string())
        self._added_ids = pa.array(
            [[token_id] for token_id in tokenizer.added_tokens.values()],
            pa.list_(pa.int32()),
        )
        self._pieces, self._piece_ids = self._added_tokens, self._added_ids

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. A null text yields an empty list."""
        data, text_offsets = utf8_bytes(texts)
        starts = _find_piece_starts(data, text_offsets)
        return _concat_lists(
            self._cached_ids(strings_from_buffer(data, starts)),
            np.searchsorted(starts, text_offsets),
        )

    def _cached_ids(self, pieces: pa.Array) -> pa.ListArray:
        if len(self._pieces) > MAX_CACHED_PIECES:
            # Evict the newest entries, since the pieces seen first tend to be the most frequent.
            num_retained = MAX_CACHED_PIECES * 3 // 4
            self._pieces, self._piece_ids = (
                self._pieces[:num_retained],
                self._piece_ids[:num_retained],
            )
        self._pieces, self._piece_ids, ids = _encode_with_cache(
            self._pieces, self._piece_ids, pieces, self._encode_pieces
        )
        return ids

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(pieces, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain_words = pieces.filter(is_plain)
        if self._normalizer:
            plain_words = pc.utf8_lower(pc.utf8_ltrim(plain_words, " "))
        plain_words = build_list_array(np.arange(len(plain_words) + 1), plain_words)
        words = pa.concat_arrays(
            [
                plain_words,
                pa.array(
                    map(self._words, pieces.filter(~is_plain).to_pylist()),
                    plain_words.type,
                ),
            ]
        )
        # Regular words cannot collide with added tokens, since the word patterns would split such a string.
        *_, ids = _encode_with_cache(
            self._added_tokens, self._added_ids, words.values, self._encode_words
        )
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )
        return _concat_lists(ids, words.offsets.to_numpy()).take(indices)

    def _words(self, piece: str) -> list[str]:
        words = []
        for index, part in enumerate(self._added.split(piece)):
            if index % 2:
                words.append(part)
            else:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                words += [
                    to_bytes(word).decode()
                    for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return words


def library_encoder(tokenizer: TokenizerFile) -> TextEncoder:
    """Create an encoder that tokenizes words with the ``tokenizers`` library's model."""
    return TextEncoder(tokenizer, partial(_tokenize_with, tokenizer.library.model))


def to_bytes(symbols: str) -> bytes:
    """Decode a string of byte-level vocabulary symbols to raw bytes."""
    return symbols.translate(SYMBOL_TO_BYTE).encode("latin-1")


def _tokenize_with(model: models.Model, words: pa.Array) -> pa.ListArray:
    data, offsets = utf8_bytes(words)
    alphabet = np.array([BYTE_TO_SYMBOL.get(byte, byte) for byte in range(256)], "<u2")
    symbols = alphabet[data].tobytes().decode("utf-16-le")
    ids, id_offsets = [], [0]
    for start, end in pairwise(offsets.tolist()):
        ids += [token.id for token in model.tokenize(symbols[start:end])]
        id_offsets.append(len(ids))
    return build_list_array(np.array(id_offsets), np.array(ids, np.int32))


def _encode_with_cache(
    known: pa.Array, ids: pa.ListArray, inputs: pa.Array, encode: WordEncoder
) -> tuple[pa.Array, ...]:
    """Encode the cache misses. Return the updated cache (``known``, ``ids``) and the token ids of ``inputs``."""
    dict_encoded = inputs.dictionary_encode()
    hits = pc.index_in(known, dict_encoded.dictionary)
    cache_indices = np.full(len(dict_encoded.dictionary), -1)
    cache_indices[hits.drop_null().to_numpy()] = np.flatnonzero(hits.is_valid())
    misses = dict_encoded.dictionary.filter(cache_indices < 0)
    cache_indices[cache_indices < 0] = len(known) + np.arange(len(misses))
    ids = pa.concat_arrays([ids, encode(misses)])
    return (
        pa.concat_arrays([known, misses]),
        ids,
        ids.take(cache_indices).take(dict_encoded.indices),
    )


def _concat_lists(ids: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets into a single list."""
    return build_list_array(ids.offsets.to_numpy()[offsets], ids.values)


def _find_piece_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find text starts, whitespace after a visible one- or two-byte character, and punctuation after an ASCII letter."""
    is_delimiter = bytes(byte in _GAPS + _MARKS for byte in range(256))
    candidates = np.flatnonzero(
        np.frombuffer(data[2:].tobytes().translate(is_delimiter), bool)
    )
    lead_byte = data[candidates]
    prev_byte = data[1:][candidates]
    delimiter = data[2:][candidates]
    after_visible = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte < 0xE0)
    )
    after_letter = ((prev_byte | 0x20) >= ord("a")) & ((prev_byte | 0x20) <= ord("z"))
    is_start = np.zeros(len(data) + 1, bool)
    is_start[2:][candidates] = after_letter | (after_visible & (delimiter <= ord(" ")))
    is_start[text_offsets] = True
    return np.flatnonzero(is_start[:-1])


def _is_supported(spec: dict) -> bool:
    """Check that the tokenizer config allows pieces to be tokenized independently."""
    steps = [
        step
        for component in filter(None, (spec["normalizer"], spec["pre_tokenizer"]))
        for step in component.get("normalizers")
        or component.get("pretokenizers")
        or [component]
    ]
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    return (
        model["type"] == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and [step["type"] for step in steps] in _SUPPORTED_PIPELINES
        and (steps[-1]["add_prefix_space"], steps[-1].get("use_regex", True))
        == (False, len(steps) == 1)
        and all(
            step["pattern"].get("Regex") in _SUPPORTED_PATTERNS
            for step in steps
            if "pattern" in step
        )
        and not any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
        and all(
            re.fullmatch(r"<[|/]?\w+\|?>", token["content"]) for token in added_tokens
        )
    )
