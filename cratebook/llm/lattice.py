"""Word segmentation lattices over a fixed token vocabulary, with forward-backward inference."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from cratebook.llm.words import lengths_to_offsets, enumerate_runs, flatten_bytes

# Longer words are split into spans of this many bytes. Tokens never cross a span boundary.
SPAN_BYTES = 128


class Vocabulary:
    """A trie of distinct, non-empty byte tokens, with lookup vectorized over start positions."""

    def __init__(self, tokens: Sequence[bytes]):
        data, offsets = flatten_bytes(pa.array(tokens, pa.large_binary()))
        lengths = np.diff(offsets)
        # Per depth: the sorted transitions (parent node and byte), and the token each completes.
        self._levels = []
        active = np.arange(len(tokens))
        nodes = np.zeros(len(tokens), np.int64)
        for depth in range(min(lengths.max(), SPAN_BYTES)):
            keys = nodes * 256 + data[offsets[active] + depth]
            transitions, nodes = np.unique(keys, return_inverse=True)
            token_ids = np.full(len(transitions), -1)
            is_terminal = lengths[active] == depth + 1
            token_ids[nodes[is_terminal]] = active[is_terminal]
            self._levels.append((transitions, token_ids))
            active = active[~is_terminal]
            nodes = nodes[~is_terminal]

    def matches(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (length, start positions, token ids) for matches that fit within `max_lengths`."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        for depth, (transitions, token_ids) in enumerate(self._levels):
            keys = nodes * 256 + data[starts + depth]
            nodes = np.searchsorted(transitions[:-1], keys)
            is_match = transitions[nodes] == keys
            is_token = is_match & (token_ids[nodes] >= 0)
            yield depth + 1, starts[is_token], token_ids[nodes[is_token]]
            can_extend = is_match & (max_lengths[starts] > depth + 1)
            starts = starts[can_extend]
            nodes = nodes[can_extend]
            if not len(starts):
                return


class Lattice:
    """A lattice over non-empty `words`, with a node per byte boundary and an edge per token match.

    Each path through a word is one segmentation. Methods take log probabilities, with a row per
    token and a column per model.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        data, offsets = flatten_bytes(words)
        self._first_spans = lengths_to_offsets(-(-np.diff(offsets) // SPAN_BYTES))
        self._span_words, span_idx = enumerate_runs(np.diff(self._first_spans))
        lengths = np.diff(
            offsets[self._span_words] + span_idx * SPAN_BYTES, append=len(data)
        )
        self._node_bounds = lengths_to_offsets(lengths + 1)
        spans, positions = enumerate_runs(lengths)

        matches = list(vocabulary.matches(data, lengths[spans] - positions))
        widths = np.concatenate(
            [np.full(len(starts), width) for width, starts, _ in matches]
        )
        starts, token_ids = (
            np.concatenate([m[field] for m in matches]) for field in (1, 2)
        )
        # Edges with the same width and end position share no node, so they form one vectorized step.
        step_keys = ((positions[starts] + widths) * 256 + widths).astype(np.uint16)
        order = np.argsort(step_keys, kind="stable")
        self._pieces = token_ids[order]
        self._spans = spans[starts[order]]
        self._sources = starts[order] + self._spans
        self._targets = self._sources + widths[order]
        boundaries = [0, *np.flatnonzero(np.diff(step_keys[order])) + 1, len(order)]
        self._steps = [slice(*bounds) for bounds in zip(boundaries, boundaries[1:])]

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the log likelihood per word and model, marginalized over all segmentations."""
        span_scores = self._forward(log_probs)[self._node_bounds[1:] - 1]
        return np.add.reduceat(span_scores, self._first_spans[:-1], dtype=np.float64)

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each token's expected count under a single model, weighted by `word_counts`."""
        end_nodes = self._node_bounds[1:] - 1
        log_alpha = self._forward(log_probs)
        log_beta = self._sweep(
            log_probs, end_nodes, self._steps[::-1], self._targets, self._sources
        )
        edge_scores = (
            log_alpha[self._sources] + log_probs[self._pieces] + log_beta[self._targets]
        )
        posteriors = np.exp(edge_scores - log_alpha[end_nodes][self._spans])
        weights = posteriors * word_counts[self._span_words][self._spans]
        return np.bincount(self._pieces, weights, len(log_probs))

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        start_nodes = self._node_bounds[:-1]
        return self._sweep(
            log_probs, start_nodes, self._steps, self._sources, self._targets
        )

    def _sweep(
        self,
        log_probs: np.ndarray,
        start_nodes: np.ndarray,
        steps: list[slice],
        sources: np.ndarray,
        targets: np.ndarray,
    ) -> np.ndarray:
        shape = (self._node_bounds[-1], *log_probs.shape[1:])
        node_scores = np.full(shape, -np.inf, log_probs.dtype)
        node_scores[start_nodes] = 0
        for step in steps:
            incoming = node_scores.take(sources[step], 0) + log_probs.take(
                self._pieces[step], 0
            )
            node_scores[targets[step]] = np.logaddexp(
                node_scores.take(targets[step], 0), incoming
            )
        return node_scores
