"""Fuzzy matching of words to lexicon terms by intersecting Levenshtein automata with a trie.

Each word has an automaton whose state is one bitset per edit distance: bit ``i`` is set if the
word's first ``i`` letters are within that distance of the letters read so far. The automaton
traverses the trie of terms, pruning a branch as soon as no bits remain set. Traversal is
vectorised across words. Transposing two adjacent letters counts as one edit.
"""

from collections.abc import Sequence

import numpy as np

from shelfline.llm.arrays import expand_ranges, find_sorted, prefix_sums, iter_slices

MAX_TERM_LETTERS = 40
MAX_EDITS = 2

_LETTERS_PER_EDIT = 4
# Maximum (word, node) visits per batch, even if every word reaches every node.
_VISITS_PER_BATCH = 2**22


def allowed_edits(term: str) -> int:
    """Allow one edit per four letters, up to two, since short words have too many near matches."""
    return min(len(term) // _LETTERS_PER_EDIT, MAX_EDITS)


class LexiconTrie:
    """A trie of distinct terms of 1 to ``MAX_TERM_LETTERS`` letters, with nodes in level order."""

    def __init__(self, terms: Sequence[str]):
        edit_budgets = {"": MAX_EDITS}
        for term in sorted(terms, key=len):
            edit_budgets |= {
                term[: end + 1]: allowed_edits(term) for end in range(len(term))
            }
        prefixes = sorted(edit_budgets, key=lambda prefix: (len(prefix), prefix))
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        parents = [nodes[prefix[:-1]] for prefix in prefixes[1:]]
        letters = [ord(prefix[-1]) if prefix else -1 for prefix in prefixes]

        self._first_child = 1 + np.searchsorted(parents, np.arange(len(prefixes) + 1))
        self._alphabet, self._letters = np.unique(letters, return_inverse=True)
        self._budgets = np.array([edit_budgets[prefix] for prefix in prefixes])
        self._terms, self._edits = np.full((2, len(prefixes)), -1)
        for term_idx, term in enumerate(terms):
            self._terms[nodes[term]], self._edits[nodes[term]] = (
                term_idx,
                allowed_edits(term),
            )
        self._longest = len(prefixes[-1]) + MAX_EDITS

    def matches(self, words: Sequence[str]) -> np.ndarray:
        """Return matches as an array with three rows: word index, term index and edit distance.

        Every term within its ``allowed_edits`` of a word is included.
        """
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.int32)
        lengths = np.fromiter(map(len, words), np.int64)
        starts = prefix_sums(lengths)
        results = [np.empty((3, 0), np.int64)]
        for length in range(1, self._longest + 1):
            word_idx = np.flatnonzero(lengths == length)
            for batch in iter_slices(
                len(word_idx), _VISITS_PER_BATCH // len(self._letters)
            ):
                batch_idx = word_idx[batch]
                for rows, *rest in self._walk(
                    letters[starts[batch_idx, None] + np.arange(length)]
                ):
                    results.append(np.array([batch_idx[rows], *rest]))
        return np.concatenate(results, axis=1)

    def _walk(self, words: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        """Traverse the trie to match equal-length words, given as rows of code points."""
        num_words, length = words.shape
        full_mask = 2 ** (length + 1) - 1
        masks = np.zeros(
            (num_words, len(self._alphabet)), np.min_scalar_type(full_mask)
        )
        for position in range(length):
            in_alphabet, letter_idx = find_sorted(self._alphabet, words[:, position])
            masks[in_alphabet, letter_idx] |= 2 << position

        rows = np.arange(num_words)
        nodes = np.zeros(num_words, np.int64)
        results = []
        initial_state = [2 ** (edits + 1) - 1 for edits in range(MAX_EDITS + 1)] + [
            0
        ] * MAX_EDITS
        states = np.repeat(
            np.array(initial_state, masks.dtype)[:, None], num_words, axis=1
        )
        while len(rows):
            parents, nodes = expand_ranges(
                self._first_child[nodes], self._first_child[nodes + 1]
            )
            rows = rows[parents]
            match_mask = masks[rows, self._letters[nodes]]
            states = (
                _advance_states(states.take(parents, axis=1), match_mask) & full_mask
            )

            active = np.flatnonzero(states[self._budgets[nodes], np.arange(len(nodes))])
            rows = rows[active]
            nodes = nodes[active]
            states = states.take(active, axis=1)
            edits = (
                MAX_EDITS
                + 1
                - (states[: MAX_EDITS + 1] >> length).sum(axis=0, dtype=np.int64)
            )
            accepted = edits <= self._edits[nodes]
            results.append(
                (rows[accepted], self._terms[nodes[accepted]], edits[accepted])
            )
        return results


def _advance_states(states: np.ndarray, match_mask: np.ndarray) -> np.ndarray:
    """Advance the automata by one letter, given a bitmask of its positions in each word.

    The first rows hold one bitset per edit distance; the rest track transpositions awaiting their
    second letter.
    """
    edit_states = states[: MAX_EDITS + 1]
    transpositions = states[MAX_EDITS + 1 :]
    next_states = [(edit_states[0] << 1) & match_mask]
    for previous, current, transposed in zip(
        edit_states, edit_states[1:], transpositions
    ):
        edited = (
            previous
            | (previous | next_states[-1]) << 1
            | transposed & (match_mask << 1)
        )
        next_states.append((current << 1) & match_mask | edited)
    return np.array([*next_states, *((edit_states[:-1] << 2) & match_mask)])
