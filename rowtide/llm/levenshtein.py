"""Fuzzy word lookup by intersecting each word's Levenshtein automaton with a lexicon trie."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np

from rowtide.llm.arrays import concat_ranges

MAX_TERM_LENGTH = 48
"""Maximum term length in characters. An automaton's positions must fit in a single integer bitmask."""
_STATES_PER_BATCH = 1 << 20


class Trie:
    """A trie of terms, each with its own maximum edit distance (insertions, deletions and substitutions).

    Nodes are term prefixes, sorted by length and then lexicographically, so a node's children are contiguous.
    """

    def __init__(self, max_edits_by_term: Mapping[str, int]):
        if not all(
            0 < len(term) <= MAX_TERM_LENGTH and 0 <= max_edits <= 8
            for term, max_edits in max_edits_by_term.items()
        ):
            raise ValueError(
                f"a term has 1 to {MAX_TERM_LENGTH} characters and tolerates up to 8 edits"
            )
        self.terms = list(max_edits_by_term)
        self.most_edits = max(max_edits_by_term.values(), default=0)
        self.tolerances = np.array(list(max_edits_by_term.values()), np.int64)
        prefixes = {
            term[:length] for term in self.terms for length in range(len(term) + 1)
        } | {""}
        prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        prefix_to_node = {prefix: node for node, prefix in enumerate(prefixes)}
        parents = [prefix_to_node[prefix[:-1]] for prefix in prefixes[1:]]
        self.first_child = 1 + np.searchsorted(parents, np.arange(len(prefixes) + 1))
        self.alphabet, self.letter = np.unique(
            [ord(prefix[-1:] or "\0") for prefix in prefixes], return_inverse=True
        )
        self.term_at = np.full(len(prefixes), -1)
        self.edits_below = np.zeros(len(prefixes), np.int64)
        for term_index, (term, max_edits) in enumerate(max_edits_by_term.items()):
            path = [prefix_to_node[term[:length]] for length in range(len(term) + 1)]
            self.term_at[path[-1]], self.edits_below[path] = term_index, np.maximum(
                self.edits_below[path], max_edits
            )

    def search(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return word indices, term indices and edit distances for all pairs within the term's maximum distance."""
        lengths = np.fromiter(map(len, words), np.int64)
        matches = [np.zeros((3, 0), np.int64)]
        candidates = np.flatnonzero(
            lengths <= max(map(len, self.terms), default=-1) + self.most_edits
        )
        batch_size = 1 + _STATES_PER_BATCH // max(
            len(self.terms), len(self.alphabet), 256
        )
        for start in range(0, len(candidates), batch_size):
            batch = candidates[start : start + batch_size]
            for word_indices, term_indices, distances in self._intersect(
                [words[index] for index in batch.tolist()], lengths[batch]
            ):
                matches.append(np.array([batch[word_indices], term_indices, distances]))
        return tuple(np.concatenate(matches, axis=1))

    def _intersect(
        self, words: list[str], lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Traverse the trie breadth-first with all automata at once, pruning branches with no active states.

        Bit ``i`` of ``states[d]`` is set if the current prefix is within ``d`` edits of ``word[:i]``.
        """
        masks = self._letter_masks(words)
        length_masks = (2 << lengths) - 1
        word_indices = np.arange(len(words))
        nodes = np.zeros(len(words), np.int64)
        states = ((2 << np.arange(self.most_edits + 1)) - 1)[:, None] & length_masks
        while len(word_indices):
            n_children = self.first_child[nodes + 1] - self.first_child[nodes]
            word_indices = np.repeat(word_indices, n_children)
            prev_states = np.repeat(states, n_children, axis=1)
            nodes = concat_ranges(self.first_child[nodes], n_children)
            states = prev_states << 1 & masks[word_indices, self.letter[nodes]]
            for edits in range(1, self.most_edits + 1):
                states[edits] |= (
                    prev_states[edits - 1]
                    | (prev_states[edits - 1] | states[edits - 1]) << 1
                )
            states &= length_masks[word_indices]
            active = np.flatnonzero(
                states[self.edits_below[nodes], np.arange(len(nodes))]
            )
            word_indices = word_indices[active]
            nodes = nodes[active]
            states = states[:, active]

            terminals = np.flatnonzero(self.term_at[nodes] >= 0)
            distances = (
                self.most_edits
                + 1
                - (states[:, terminals] >> lengths[word_indices[terminals]] & 1).sum(
                    axis=0
                )
            )
            is_match = distances <= self.tolerances[self.term_at[nodes[terminals]]]
            yield word_indices[terminals[is_match]], self.term_at[
                nodes[terminals[is_match]]
            ], distances[is_match]

    def _letter_masks(self, words: list[str]) -> np.ndarray:
        """For each word and alphabet character, return a bitmask of the 1-based positions where it occurs."""
        masks = np.zeros((len(words), len(self.alphabet)), np.int64)
        for position, code_points in enumerate(
            np.array(words).view(np.uint32).reshape(len(words), -1).T, 1
        ):
            char_indices = np.searchsorted(self.alphabet, code_points, "right") - 1
            masks[np.arange(len(words)), char_indices] |= (
                self.alphabet[char_indices] == code_points
            ).astype(np.int64) << position
        return masks
