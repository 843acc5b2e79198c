"""A skip-chain conditional random field (Sutton and McCallum, 2004) that tags people and addresses.

Chain edges connect adjacent tokens. Skip edges connect repeated capitalised tokens and usernames within a
document (ignoring case, accents and possessive endings) to the hub, the mention with the strongest evidence.
Loopy belief propagation can then transfer a label from "Dr. Varga" to a distant "Varga" with no title.
Messages to the hub are combined by geometric mean, so repetition alone does not increase confidence.
"""

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starwright.llm.batches import group_start_mask
from starwright.llm.words import WHITE_SPACE, Words

LABELS = ("other", "name", "address", "username")
OFFSETS = (-2, -1, 0, 1, 2)
MIN_LEXICON_TEXTS = 6
MIN_SKIP_DISTANCE = 4
MESSAGE_PASSES = 5
L1_PENALTY = 0.6

PUNCTUATION = "\"'()[]{}<>,.;:!?*«»“”‘’¿¡"
POSSESSIVE = "['’][sS]$"

# A token's shape is the first pattern that its stripped form matches. The first four can be linked by skip edges.
_SHAPES = (
    r"\p{Lu}[\p{L}'’-]*\p{Ll}",
    r"\p{Lu}[\p{Lu}'’-]+",
    r"@[\p{L}\w]+",
    r"\p{Ll}+(?:[._]\p{Ll}{2,}[0-9]{0,4}|_?[0-9]{1,4})",
    r"\p{Ll}+",
    r"\p{Lu}",
    r"[0-9]{1,4}[a-zA-Z]?",
    r"[0-9]{5}",
    r".+@.+",
)
_LINKABLE_SHAPES = 4
_IMPOSSIBLE_SCORE = -30
_MAX_AGREEMENT_BONUS = 4
_TRAILING_PUNCTUATION = pa.array([".", ",", ":", "!", "?", ">"])
_NUM_FORMS = len(_SHAPES) + len(_TRAILING_PUNCTUATION) + 2


class TokenBatch:
    """Whitespace-delimited tokens for a batch of texts. ``lexicon`` defaults to the batch's frequent words.

    ``features`` has one column per distinct token, holding its shape, trailing punctuation and word feature ids,
    plus a final padding column. ``contexts`` holds, per offset, the column index of each token's context token.
    """

    def __init__(self, texts: pa.Array, lexicon: pa.Array | None = None):
        self.words = Words.split(texts, WHITE_SPACE, lower=False)
        vocabulary = self.words.vocabulary
        stripped_words = pc.replace_substring_regex(
            pc.utf8_trim(vocabulary, PUNCTUATION), POSSESSIVE, ""
        )
        self.lowered = pc.utf8_lower(stripped_words)
        self.shapes = _classify_word_shapes(stripped_words)
        self.lexicon = self._common_words() if lexicon is None else lexicon
        punctuation_ids = _lookup_indices(
            pc.utf8_slice_codeunits(vocabulary, -1), _TRAILING_PUNCTUATION
        )
        lexicon_ids = _lookup_indices(self.lowered, self.lexicon)
        feature_ids = np.stack(
            [self.shapes, len(_SHAPES) + 1 + punctuation_ids, _NUM_FORMS + lexicon_ids]
        )
        self.features = np.pad(feature_ids, ((0, 0), (0, 1)), constant_values=-1)

        text_ids = np.repeat(np.arange(len(texts)), self.words.counts)
        self.chained = text_ids[:-1] == text_ids[1:]
        is_unknown_name = ((self.shapes == 0) & (lexicon_ids == len(self.lexicon)))[
            self.words.ids
        ]
        can_continue_name = (
            is_unknown_name
            & (punctuation_ids == len(_TRAILING_PUNCTUATION))[self.words.ids]
        )
        self.contexts = self._contexts(
            text_ids, self.chained & can_continue_name[:-1] & is_unknown_name[1:]
        )

    def _common_words(self) -> pa.Array:
        encoded = self.lowered.dictionary_encode()
        positions = np.arange(len(self.words.ids))
        word_ids, _ = np.unique(
            [encoded.indices.to_numpy()[self.words.ids], self.words.text_of(positions)],
            axis=1,
        )
        return encoded.dictionary.filter(np.bincount(word_ids) >= MIN_LEXICON_TEXTS)

    def _contexts(
        self, text_ids: np.ndarray, joins_next: np.ndarray
    ) -> list[np.ndarray]:
        """Return the context token ids at each offset.

        Offsets are relative to the boundaries of a run of joined tokens, so a title is context for every word of a name.
        """
        is_run_start = np.append(True, ~joins_next)[: len(text_ids)]
        run_ids = np.cumsum(is_run_start) - 1
        run_bounds = np.append(np.flatnonzero(is_run_start), len(text_ids))
        padding = max(map(abs, OFFSETS))
        padded_word_ids, padded_text_ids = (
            np.pad(values, padding, constant_values=-1)
            for values in (self.words.ids, text_ids)
        )

        def get_context_ids(offset: int) -> np.ndarray:
            origins = padding + (run_bounds[:-1] if offset < 0 else run_bounds[1:] - 1)
            return np.where(
                padded_text_ids[origins + offset] == padded_text_ids[origins],
                padded_word_ids[origins + offset],
                -1,
            )[run_ids]

        return [
            get_context_ids(offset) if offset else self.words.ids for offset in OFFSETS
        ]

    @cached_property
    def mentions(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions and group ids of linkable tokens, grouped by text and normalised form.

        A token fewer than ``MIN_SKIP_DISTANCE`` positions after another in its group is not counted as a new mention.
        """
        is_linkable = self.shapes < _LINKABLE_SHAPES
        normalized = pc.replace_substring_regex(
            pc.utf8_normalize(self.lowered.filter(is_linkable), "NFD"), r"\p{M}|@", ""
        )
        keys = np.zeros(len(is_linkable), np.int64)
        keys[is_linkable] = normalized.dictionary_encode().indices.to_numpy()
        positions = np.flatnonzero(is_linkable[self.words.ids])
        group_ids = (
            self.words.text_of(positions) * len(keys) + keys[self.words.ids[positions]]
        )
        order = np.argsort(group_ids, kind="stable")
        order = order[
            group_start_mask(group_ids[order])
            | (np.diff(positions[order], prepend=0) >= MIN_SKIP_DISTANCE)
        ]
        return positions[order], group_ids[order]


@dataclass(frozen=True)
class SkipChainModel:
    """CRF log-potentials: ``local`` is indexed by offset, label and feature; ``chain`` and ``skip`` by label pair."""

    lexicon: pa.Array
    local: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, num_iterations: int = 60
    ) -> "SkipChainModel":
        """Train the model piecewise, given one label per token.

        Rprop maximises the chain likelihood; a token is restricted to labels observed with its own features.
        The potential shared by all skip edges is then estimated from hub and spoke label co-occurrences,
        relative to the spokes' mean log-beliefs.
        """
        tokens = TokenBatch(texts)
        targets = np.eye(len(LABELS), dtype=np.float32)[:, labels]
        weight_shapes = [
            (len(OFFSETS), len(LABELS), _NUM_FORMS + len(tokens.lexicon) + 2),
            (len(LABELS), len(LABELS)),
        ]
        weights, prev_signs = (
            [np.zeros(shape, np.float32) for shape in weight_shapes] for _ in range(2)
        )
        step_sizes = [np.full(shape, 0.1) for shape in weight_shapes]
        model = cls(
            tokens.lexicon, *weights, skip=np.zeros(weight_shapes[1], np.float32)
        )
        center_index = OFFSETS.index(0)
        model.local[center_index, 1:][
            model._feature_sums(tokens, targets)[center_index, 1:] == 0
        ] = _IMPOSSIBLE_SCORE
        for _ in range(num_iterations):
            for weight, prev_sign, step_size, gradient in zip(
                weights, prev_signs, step_sizes, model._gradient(tokens, targets)
            ):
                sign = np.sign(gradient - L1_PENALTY * np.sign(weight)) * (
                    weight > _IMPOSSIBLE_SCORE
                )
                sign_product = sign * prev_sign
                np.clip(
                    step_size
                    * np.select([sign_product > 0, sign_product < 0], [1.3, 0.5], 1),
                    0.01,
                    1,
                    out=step_size,
                )
                prev_sign[...] = sign * (sign_product >= 0)
                weight += step_size * prev_sign

        hubs, spokes, _ = _build_skip_edges(tokens, model._local_scores(tokens))
        cooccurrences = targets[:, hubs] @ targets[:, spokes].T + 0.1
        mean_log_beliefs = np.log(model.beliefs(tokens)[:, spokes]).sum(axis=1) / max(
            len(spokes), 1
        )
        bonus = np.minimum(-mean_log_beliefs, _MAX_AGREEMENT_BONUS)
        return replace(
            model,
            skip=np.log(cooccurrences / cooccurrences.sum(axis=1, keepdims=True))
            + bonus,
        )

    def beliefs(self, tokens: TokenBatch) -> np.ndarray:
        """Return the probability of each label (rows) for each token (columns)."""
        return self._propagate(tokens, self._local_scores(tokens))[0]

    def _local_scores(self, tokens: TokenBatch) -> np.ndarray:
        scores = np.zeros((len(LABELS), len(tokens.words.ids)), np.float32)
        for weights, context in zip(self.local, tokens.contexts):
            scores += (
                weights.take(tokens.features, axis=1).sum(axis=1).take(context, axis=1)
            )
        return scores

    def _propagate(
        self, tokens: TokenBatch, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a fixed number of sum-product message passing iterations, vectorised over all edges in the batch.

        Returns the token beliefs, plus the left and right endpoint beliefs of each chain edge excluding its own messages.
        """
        local_potentials = np.exp(
            np.maximum(scores - scores.max(axis=0), _IMPOSSIBLE_SCORE)
        )
        chain = np.exp(self.chain)
        skip = np.exp(self.skip)
        hubs, spokes, hub_starts = _build_skip_edges(tokens, scores)
        degrees = np.diff(hub_starts, append=len(spokes))
        text_ends = np.flatnonzero(~tokens.chained)
        spoke_weights = np.repeat(1 / degrees, degrees).astype(np.float32)

        from_left, from_right, from_skip = (
            np.ones_like(local_potentials) for _ in range(3)
        )
        to_hub = np.ones((len(LABELS), len(spokes)), np.float32)
        for _ in range(MESSAGE_PASSES):
            skip_beliefs = local_potentials * from_skip
            left_beliefs = (skip_beliefs * from_left)[:, :-1]
            right_beliefs = (skip_beliefs * from_right)[:, 1:]
            from_left[:, 1:], from_right[:, :-1] = _compute_messages(
                chain.T, left_beliefs
            ), _compute_messages(chain, right_beliefs)
            from_left[:, text_ends + 1] = from_right[:, text_ends] = 1

            chain_beliefs = local_potentials * from_left * from_right
            from_skip[:, spokes] = _compute_messages(
                skip.T,
                chain_beliefs.take(hubs, axis=1)
                * from_skip.take(hubs, axis=1)
                / to_hub,
            )
            to_hub = (
                _compute_messages(skip, chain_beliefs.take(spokes, axis=1))
                ** spoke_weights
            )
            from_skip[:, hubs[hub_starts]] = np.multiply.reduceat(
                to_hub, hub_starts, axis=1
            )
        beliefs = chain_beliefs * from_skip
        return beliefs / beliefs.sum(axis=0), left_beliefs, right_beliefs

    def _gradient(
        self, tokens: TokenBatch, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the local and chain gradients: observed minus expected feature counts.

        The chain only needs to recognise one mention of an entity, so the others are treated as unlabelled.
        """
        scores = self._local_scores(tokens)
        beliefs, left, right = self._propagate(tokens, scores)
        _, spokes, _ = _build_skip_edges(tokens, scores)
        entity_spokes = spokes[targets[0, spokes] == 0]
        targets = targets.copy()
        targets[:, entity_spokes] = beliefs[:, entity_spokes]
        edges = np.flatnonzero(tokens.chained)
        potential = np.exp(self.chain, dtype=np.float64)
        left = left[:, edges]
        right = right[:, edges]
        expected = potential * np.einsum(
            "in,jn->ij", left / np.einsum("in,ij,jn->n", left, potential, right), right
        )
        observed = np.einsum("in,jn->ij", targets[:, edges], targets[:, edges + 1])
        return self._feature_sums(tokens, targets - beliefs), observed - expected

    def _feature_sums(self, tokens: TokenBatch, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, indexed by label and token, over the tokens that have each local feature."""
        sums = np.zeros_like(self.local)
        for offset_sums, context in zip(sums, tokens.contexts):
            for feature_ids in tokens.features.take(context, axis=1) % sums.shape[2]:
                offset_sums += [
                    np.bincount(feature_ids, row, sums.shape[2]) for row in values
                ]
        return sums


def _classify_word_shapes(words: pa.Array) -> np.ndarray:
    shapes = np.full(len(words), len(_SHAPES))
    unmatched = np.arange(len(words))
    for shape, pattern in enumerate(_SHAPES):
        matches = pc.match_substring_regex(
            words.take(unmatched), f"^(?:{pattern})$"
        ).to_numpy(zero_copy_only=False)
        shapes[unmatched[matches]], unmatched = shape, unmatched[~matches]
    return shapes


def _lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return each value's index in ``value_set``, or ``len(value_set)`` if it is missing."""
    return pc.index_in(values, value_set).fill_null(len(value_set)).to_numpy()


def _build_skip_edges(
    tokens: TokenBatch, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hub and spoke positions of all skip edges, grouped by hub, and each hub's first edge index."""
    mentions, group_ids = tokens.mentions
    scores = scores.take(mentions, axis=1)
    order = np.lexsort((scores[0] - scores[1:].max(axis=0), group_ids))
    mentions = mentions[order]
    is_hub = group_start_mask(group_ids[order])
    hubs = mentions[is_hub][np.cumsum(is_hub) - 1][~is_hub]
    return hubs, mentions[~is_hub], np.flatnonzero(group_start_mask(hubs))


def _compute_messages(potential: np.ndarray, sender_beliefs: np.ndarray) -> np.ndarray:
    """Compute normalised messages. Unlike ``@``, ``einsum`` spawns no threads that compete with Spark tasks."""
    messages = np.einsum("ij,jn->in", potential, sender_beliefs)
    return messages / messages.sum(axis=0)
