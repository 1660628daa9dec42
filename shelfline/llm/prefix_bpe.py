"""Batch byte-pair encoding (BPE) by traversing a trie of the input words.

The algorithm relies on two properties of BPE. First, removing the last token from an encoding gives
the encoding of the remaining prefix. Second, a token sequence is a valid encoding if and only if
every adjacent pair is *compatible*, meaning that its concatenation encodes to the same two tokens.
Each trie node therefore only needs to track its prefix's last token: the unique token that ends at
the node and is compatible with the last token of the ancestor where it starts.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import lru_cache

_CACHE_SIZE = 2**18
_NO_MERGE_RANK = 2**62


class PrefixEncoder:
    """BPE encoder that applies ranked ``merges`` to words with one character per symbol.

    ``word_end`` is the vocabulary's end-of-word suffix, appended to a word's last symbol.
    """

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        word_end: str = "",
    ):
        self._ids, self._word_end = vocabulary, word_end
        self._ranks: dict[tuple[int, int], int] = {}
        self._origins: dict[int, tuple[int, int, int]] = {}
        self._lengths = dict.fromkeys(vocabulary.values(), 1)
        for rank, (left, right) in enumerate(merges):
            pair = (vocabulary[left], vocabulary[right])
            merged = vocabulary[left + right]
            if merged in self._origins:
                raise ValueError(
                    f"the token {left + right!r} comes from more than one merge"
                )
            self._ranks[pair], self._origins[merged] = rank, (rank, *pair)
            self._lengths[merged] = self._lengths[pair[0]] + self._lengths[pair[1]]

        # A token is unreachable if an earlier merge crosses the boundary between its two parts.
        self._unreachable: set[int] = set()
        for merged, (rank, *pair) in self._origins.items():
            if self._unreachable.intersection(pair) or not self._stay_apart(
                *pair, until=rank
            ):
                self._unreachable.add(merged)
        self._beginnings = {
            token[:end] for token in vocabulary for end in range(len(token))
        }
        self._compatible = lru_cache(_CACHE_SIZE)(self._stay_apart)
        self._extend = lru_cache(_CACHE_SIZE)(self._tokens_ending)

    def encode(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Return the token ids for each distinct word."""
        trie: dict = {}
        for word in words:
            node = trie
            for symbol in word[:-1]:
                node = node.get(symbol) or node.setdefault(symbol, {})
            node.setdefault(word[-1] + self._word_end, {})[None] = word
        return dict(self._walk(trie))

    def _walk(self, trie: dict) -> Iterator[tuple[str, list[int]]]:
        """Yield (word, token ids) depth-first, tracking the last token of each prefix on the path."""
        last_tokens: list[int] = []
        stack = [(iter(trie.items()), "")]
        while stack:
            children, tail = stack[-1]
            for symbol, child in children:
                if symbol is None:
                    yield child, self._read_back(last_tokens)
                    continue
                next_tail, candidates = self._extend(tail, symbol)
                for token, length in candidates:
                    if length > len(last_tokens) or self._compatible(
                        last_tokens[-length], token
                    ):
                        break
                last_tokens.append(token)
                stack.append((iter(child.items()), next_tail))
                break
            else:
                stack.pop()
                del last_tokens[-1:]

    def _read_back(self, last_tokens: list[int]) -> list[int]:
        tokens, end = [], len(last_tokens)
        while end:
            tokens.append(last_tokens[end - 1])
            end -= self._lengths[tokens[-1]]
        return tokens[::-1]

    def _tokens_ending(
        self, tail: str, symbol: str
    ) -> tuple[str, tuple[tuple[int, int], ...]]:
        """Return the next tail and the candidate last tokens of ``tail + symbol``.

        The next tail is the longest suffix that is also a proper prefix of a vocabulary token.
        """
        suffixes = [tail[start:] + symbol for start in range(len(tail) + 1)]
        tokens = [self._ids.get(suffix) for suffix in suffixes[:-1]]
        reachable = [
            t for t in tokens if t in self._origins and t not in self._unreachable
        ]
        candidates = tuple(
            (t, self._lengths[t]) for t in (*reachable, self._ids[symbol])
        )
        return next(filter(self._beginnings.__contains__, suffixes), ""), candidates

    def _stay_apart(self, left: int, right: int, until: int = _NO_MERGE_RANK) -> bool:
        """Return True if no merge with rank less than ``until`` crosses the two tokens' boundary.

        Undoes the tokens' merges in reverse order, checking at each step that the pair at the
        boundary would not have been merged first. Merges of equal rank are applied left to right.
        """
        no_origin = (-1, None, None)
        while self._ranks.get((left, right), _NO_MERGE_RANK) >= until:
            left_rank, _, left_inner = self._origins.get(left, no_origin)
            right_rank, right_inner, _ = self._origins.get(right, no_origin)
            if left_rank > right_rank:
                left, until = left_inner, left_rank
            elif right_rank >= 0:
                right, until = right_inner, right_rank + 1
            else:
                return True
        return False
