"""Speculative byte-pair encoding (BPE) with an exact fallback.

Greedy longest match proposes candidate tokens for each word. A token sequence is the correct encoding if and
only if every adjacent pair re-encodes to itself (Berglund and van der Merwe, 2023). This check is vectorised
over all pairs in a batch, and only words with an invalid pair fall back to standard BPE merging.
"""

import heapq
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starwright.llm.batches import (
    Columns,
    lengths_to_offsets,
    map_column,
    build_list_array,
    utf8_bytes,
)
from starwright.llm.tokenizing import (
    BYTE_TO_SYMBOL,
    TextEncoder,
    TokenizerFile,
    to_bytes,
)


def encode(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Replace ``text`` with token ``ids``, matching ``tokenizers`` without special tokens, truncation or padding.

    Null or empty text produces no IDs. Rows are encoded independently, and any existing ``ids`` column is replaced.
    """
    encoder = speculative_encoder(tokenizer)
    return map_column(docs, "text", lambda texts: [encoder(texts)], "ids array<int>")


def decode(encoded_docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Replace ``ids`` with decoded ``text``, keeping special tokens. Nulls and out-of-vocabulary IDs are skipped."""
    decoder = Decoder(tokenizer)
    return map_column(encoded_docs, "ids", lambda ids: [decoder(ids)], "text string")


def encode_and_decode(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Replace ``text`` with token ``ids`` and their round-trip ``decoded`` text in a single pass."""
    encoder = speculative_encoder(tokenizer)
    decoder = Decoder(tokenizer)

    def round_trip(texts: pa.Array) -> Columns:
        ids = encoder(texts)
        return [ids, decoder(ids)]

    return map_column(docs, "text", round_trip, "ids array<int>, decoded string")


@cache
def speculative_encoder(tokenizer: TokenizerFile) -> TextEncoder:
    """Return a cached text encoder that encodes words with a ``MergeTable``."""
    return TextEncoder(tokenizer, MergeTable(tokenizer.spec["model"]).encode_words)


class MergeTable:
    """BPE merge rules stored as arrays indexed by token ID or rank, with a trie for token lookup."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self._size = max(vocabulary.values()) + 1
        alphabet = [chr(BYTE_TO_SYMBOL.get(byte, byte)) for byte in range(256)]
        self._inner_symbol = np.array([vocabulary[char] for char in alphabet])
        self._last_symbol = np.array([vocabulary[char + suffix] for char in alphabet])

        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self._merges = {
            (left, right): (rank, token)
            for rank, (left, right, token) in enumerate(merges)
        }
        self._left, self._right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._ranks = pd.Index(self._left * self._size + self._right)
        ranks = np.arange(len(merges))
        self._born = np.full(self._size, -1)
        self._born[merged] = ranks
        if np.any(
            (self._born[merged] != ranks)
            | (np.maximum(self._born[self._left], self._born[self._right]) >= ranks)
        ):
            raise ValueError(
                "Each token must come from one merge, which follows those of its parts"
            )
        self._build_trie(merges, self._compatible(self._left, self._right, ranks))

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs for each word. Words must be non-empty."""
        data, offsets = utf8_bytes(words)
        symbols = self._inner_symbol[data]
        symbols[offsets[1:] - 1] = self._last_symbol[data[offsets[1:] - 1]]
        tokens, word_idx = self.propose(symbols, offsets)
        invalid_idx = self.failing_words(tokens, word_idx)
        fallback = [
            self.merge_exactly(symbols[offsets[i] : offsets[i + 1]].tolist())
            for i in invalid_idx.tolist()
        ]
        proposed = build_list_array(
            lengths_to_offsets(np.bincount(word_idx, minlength=len(words))),
            tokens.astype(np.int32),
        )
        take_idx = np.arange(len(words))
        take_idx[invalid_idx] = len(words) + np.arange(len(invalid_idx))
        return pa.concat_arrays([proposed, pa.array(fallback, proposed.type)]).take(
            take_idx
        )

    def propose(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate tokens from greedy longest match, along with each token's word index."""
        word_idx = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        word_end = offsets[word_idx + 1]
        longest = symbols.copy()
        next_pos = np.arange(1, len(symbols) + 1)
        start = np.arange(len(symbols))
        node = np.zeros(len(symbols), np.int64)
        depth = 0
        while len(start):
            node = (
                self._edges.get_indexer(node * self._size + symbols[start + depth]) + 1
            )
            depth += 1
            is_token = self._token_at[node] >= 0
            longest[start[is_token]], next_pos[start[is_token]] = (
                self._token_at[node[is_token]],
                start[is_token] + depth,
            )
            is_active = (node > 0) & (start + depth < word_end[start])
            start, node = start[is_active], node[is_active]

        is_token_start = np.zeros(len(symbols), bool)
        start = offsets[:-1]
        while len(start):
            is_token_start[start] = True
            start = next_pos[start][next_pos[start] < word_end[start]]
        return longest[is_token_start], word_idx[is_token_start]

    def failing_words(self, tokens: np.ndarray, word_idx: np.ndarray) -> np.ndarray:
        """Return the indices of words containing an adjacent token pair that BPE could not produce."""
        pair_idx = np.flatnonzero(word_idx[:-1] == word_idx[1:])
        rank_limit = np.full(len(pair_idx), len(self._ranks))
        return np.unique(
            word_idx[
                pair_idx[
                    ~self._compatible(
                        tokens[pair_idx], tokens[pair_idx + 1], rank_limit
                    )
                ]
            ]
        )

    def merge_exactly(self, tokens: list[int | None]) -> list[int]:
        """Apply BPE merges to one word in rank order, breaking ties from left to right."""
        merges = self._merges
        heap = [
            (merges[pair], pos, pair)
            for pos, pair in enumerate(pairwise(tokens))
            if pair in merges
        ]
        heapq.heapify(heap)
        tokens.append(None)
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))
        while heap:
            (_, token), pos, pair = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if (tokens[pos], tokens[right_pos]) != pair:
                continue
            tokens[pos], tokens[right_pos] = token, None
            successor = next_pos[pos] = next_pos[right_pos]
            prev_pos[successor] = pos
            if (pair := (tokens[prev_pos[pos]], token)) in merges:
                heapq.heappush(heap, (merges[pair], prev_pos[pos], pair))
            if (pair := (token, tokens[successor])) in merges:
                heapq.heappush(heap, (merges[pair], pos, pair))
        return [token for token in tokens if token is not None]

    def _compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Return a mask of token pairs whose boundary is not crossed by any merge with rank below ``rank_limit``.

        Repeatedly splits the more recently merged token. The two subtokens at the boundary must not merge
        earlier than the merge that was just undone. On equal ranks, the leftmost merge takes priority.
        """
        is_compatible = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        while len(pair_idx):
            rank = self._ranks.get_indexer(left * self._size + right)
            crosses_boundary = (rank >= 0) & (rank < rank_limit)
            is_compatible[pair_idx[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(self._born[left], self._born[right]) >= 0
            )
            pair_idx = pair_idx[is_active]
            left = left[is_active]
            right = right[is_active]
            left_rank = self._born[left]
            right_rank = self._born[right]
            split_left = left_rank > right_rank
            rank_limit = np.where(split_left, left_rank, right_rank + 1)
            left = np.where(split_left, self._right[left_rank], left)
            right = np.where(split_left, right, self._left[right_rank])
        return is_compatible

    def _build_trie(
        self, merges: list[tuple[int, int, int]], reachable: np.ndarray
    ) -> None:
        """Build a trie of the tokens BPE can produce. Node 0 is the root, and edge ``n`` leads to node ``n + 1``."""
        token_symbols = {
            symbol: (symbol,)
            for symbol in [*self._inner_symbol.tolist(), *self._last_symbol.tolist()]
        }
        for (left, right, token), is_reachable in zip(merges, reachable):
            if is_reachable and left in token_symbols and right in token_symbols:
                token_symbols[token] = token_symbols[left] + token_symbols[right]
        edges, node_to_token = {}, {}
        for token, symbols in token_symbols.items():
            node = 0
            for symbol in symbols:
                node = edges.setdefault(node * self._size + symbol, len(edges) + 1)
            node_to_token[node] = token
        self._edges = pd.Index(list(edges))
        self._token_at = np.full(len(edges) + 1, -1)
        self._token_at[list(node_to_token)] = list(node_to_token.values())


class Decoder:
    """Decodes lists of token IDs to text. If the tokenizer file has no decoder, raw tokens are joined with spaces."""

    def __init__(self, tokenizer: TokenizerFile):
        decoder_type = (tokenizer.spec["decoder"] or {}).get("type")
        if decoder_type not in (None, "ByteLevel"):
            raise ValueError(f"The {decoder_type} decoder is not supported")
        token_to_bytes = to_bytes if decoder_type else str.encode
        bytes_by_id = {
            token_id: token_to_bytes(text)
            for text, token_id in tokenizer.spec["model"]["vocab"].items()
        }
        bytes_by_id |= {
            token_id: text.encode() for text, token_id in tokenizer.added_tokens.items()
        }
        self._tokens = pa.array(
            [*map(bytes_by_id.get, range(max(bytes_by_id) + 1)), None], pa.binary()
        )
        self._separator = b"" if decoder_type else b" "

    def __call__(self, ids: pa.ListArray) -> list[str]:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        texts = pc.binary_join(
            build_list_array(offsets, tokens), pa.scalar(self._separator)
        )
        return [text.decode(errors="replace") for text in texts.to_pylist()]
