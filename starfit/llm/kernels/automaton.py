"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE produces.

Transitions are labelled with tokens (Berglund, Martens and van der Merwe, "Constructing a BPE
tokenization DFA", 2024). Every state is accepting, and each string matches exactly one path, which
is its encoding. Merges are never applied to the input text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from starfit.llm.kernels.arrays import lengths_to_offsets, offsets_to_group_ids

# Token ids of a BPE merge: (left, right, merged).
Merge = tuple[int, int, int]
START_STATE = 0
# Below this many words, a scalar loop is faster than vectorized processing.
MIN_VECTORIZED_WORDS = 8


@dataclass(frozen=True)
class TransitionTable:
    """The DFA transition table. All transitions on a token lead to the state ``target[token]``.

    The table is indexed by state and ``column[token]``. Most transitions exist, so only the gaps
    (ranges of missing transitions) are stored.
    """

    target: np.ndarray
    column: np.ndarray
    gap_starts: np.ndarray
    gap_ends: np.ndarray

    @classmethod
    def of(cls, merges: Sequence[Merge], n_tokens: int) -> TransitionTable:
        """Build the table merge by merge, starting from one state with a self-loop per symbol.

        Each merge adds a transition on the merged token alongside every left-then-right path. It
        then redirects the left token's transitions to a copy of their target state that has no
        transition on the right token.
        """
        column, widths = _assign_token_columns(merges, n_tokens)
        target = [START_STATE] * n_tokens
        # Each new state is a copy of its parent state with one more range of columns removed.
        parents = [START_STATE]
        gaps = [(0, 0)]
        unreachable = []

        def collect_gaps(state: int) -> list[tuple[int, int]]:
            state_gaps = []
            while state != START_STATE:
                state_gaps.append(gaps[state])
                state = parents[state]
            return state_gaps

        for (left, right, merged), width in zip(merges, widths, strict=True):
            left_state, right_column = target[left], column[right]
            if any(
                start <= right_column < end for start, end in collect_gaps(left_state)
            ):
                unreachable.append(merged)
            target[merged] = target[right]
            target[left] = len(parents)
            parents.append(left_state)
            gaps.append((right_column, right_column + width))

        used_states, target = np.unique([START_STATE, *target], return_inverse=True)
        gaps_by_state = [
            np.array([(0, 0), *collect_gaps(state)]) for state in used_states.tolist()
        ]
        intervals = np.concatenate(
            [row_gaps + row * n_tokens for row, row_gaps in enumerate(gaps_by_state)]
        )
        intervals = intervals[np.argsort(intervals[:, 0])]
        ends = np.maximum.accumulate(intervals[:, 1])
        run_starts = np.flatnonzero(intervals[:, 0] > np.append(-1, ends[:-1]))
        target = np.where(
            _flag_derived_tokens(unreachable, merges, n_tokens), -1, target[1:]
        )
        return cls(
            target,
            np.array(column),
            intervals[run_starts, 0],
            ends[np.append(run_starts[1:], 0) - 1],
        )

    def exist(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return whether each state has a transition on the corresponding token."""
        indices = states * len(self.column) + self.column[tokens]
        in_gap = (
            indices
            < self.gap_ends[np.searchsorted(self.gap_starts, indices, "right") - 1]
        )
        return (self.target[tokens] >= 0) & ~in_gap


def _assign_token_columns(
    merges: Sequence[Merge], n_tokens: int
) -> tuple[list[int], list[int]]:
    """Return the column index of each token and the number of columns each merge removes.

    A state with no transition on a token never gains one on the tokens that later merges form by
    extending it to the right. Placing those tokens directly after it, latest first, keeps them in
    one contiguous range.
    """
    subtree_sizes = [1] * n_tokens
    offsets = {}
    widths = []
    for left, right, merged in reversed(merges):
        offsets[merged] = subtree_sizes[left]
        subtree_sizes[left] += subtree_sizes[merged]
        widths.append(subtree_sizes[right])
    root_sizes = [
        size * (token not in offsets) for token, size in enumerate(subtree_sizes)
    ]
    column = lengths_to_offsets(root_sizes)[:-1].tolist()
    for left, _, merged in merges:
        column[merged] = column[left] + offsets[merged]
    return column, widths[::-1]


def _flag_derived_tokens(
    tokens: list[int], merges: Sequence[Merge], n_tokens: int
) -> list[bool]:
    """Flag every token that is in ``tokens`` or is derived from one of them through merges."""
    flags = np.isin(np.arange(n_tokens), tokens).tolist()
    for left, right, merged in merges:
        flags[merged] = flags[merged] or flags[left] or flags[right]
    return flags


@dataclass(frozen=True)
class ReverseTokenTrie:
    """A trie of reversed token symbol sequences, used to find the tokens ending at a position.

    ``edges[n]`` encodes the parent node and symbol of the edge that leads to node ``n + 1``.
    """

    length: np.ndarray
    edges: np.ndarray
    token_at: np.ndarray
    next_shorter: np.ndarray

    @classmethod
    def of(cls, merges: Sequence[Merge], n_tokens: int) -> ReverseTokenTrie:
        """Build the trie from BPE merges. Symbols are the base tokens that no merge produces."""
        token_paths = [(token,) for token in range(n_tokens)]
        for left, right, merged in merges:
            token_paths[merged] = token_paths[right] + token_paths[left]
        token_by_path = {path: token for token, path in enumerate(token_paths)}
        paths = {path[:n] for path in token_paths for n in range(len(path) + 1)}
        nodes = {
            path: n for n, path in enumerate(sorted(paths, key=lambda p: (len(p), p)))
        }
        edges = [nodes[path[:-1]] * n_tokens + path[-1] for path in nodes if path]

        def find_next_shorter(path: tuple[int, ...]) -> int:
            suffixes = (path[:n] for n in range(len(path) - 1, 0, -1))
            return next(
                (
                    token_by_path[suffix]
                    for suffix in suffixes
                    if suffix in token_by_path
                ),
                -1,
            )

        token_at = (token_by_path.get(path, -1) for path in nodes)
        fields = (
            map(len, token_paths),
            edges,
            token_at,
            map(find_next_shorter, token_paths),
        )
        return cls(*[np.fromiter(values, np.int64) for values in fields])

    def longest(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the longest token ending at each symbol, without crossing word boundaries."""
        longest = symbols.copy()
        positions = np.arange(len(symbols))
        max_depth = positions - offsets[offsets_to_group_ids(offsets)]
        nodes = symbols + 1
        depth = 1
        while len(positions):
            keys = nodes * len(self.length) + symbols[positions - depth]
            nodes = np.searchsorted(self.edges, keys, "right")
            active = np.flatnonzero(
                (self.edges[nodes - 1] == keys) & (max_depth[positions] >= depth)
            )
            positions = positions[active]
            nodes = nodes[active]
            depth = depth + 1
            matches = self.token_at[nodes]
            longest[positions] = np.where(matches >= 0, matches, longest[positions])
        return longest


def find_accepted_paths(
    transitions: TransitionTable,
    trie: ReverseTokenTrie,
    symbols: np.ndarray,
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tokens on each word's unique accepted path, and their per-word offsets.

    Every prefix of a word also has a unique path. Its last token is the only one that ends at that
    position and has a transition from the state of a shorter prefix, so all words can advance one
    symbol at a time using only table lookups.
    """
    last_token = trie.longest(symbols, offsets)
    word_lengths = np.diff(offsets)
    starts = offsets[np.argsort(-word_lengths)]
    for prefix_length, n_words in enumerate(
        len(word_lengths) - np.cumsum(np.bincount(word_lengths))[:-1], 1
    ):
        if n_words < MIN_VECTORIZED_WORDS:
            for word in np.flatnonzero(word_lengths >= prefix_length):
                _advance_single_word(
                    transitions, trie, last_token[offsets[word] : offsets[word + 1]]
                )
            break
        positions = starts[:n_words] + prefix_length - 1
        while len(positions):
            tokens = last_token[positions]
            length = trie.length[tokens]
            states = np.where(
                length < prefix_length,
                transitions.target[last_token[positions - length]],
                START_STATE,
            )
            positions = positions[~transitions.exist(states, tokens)]
            last_token[positions] = trie.next_shorter[last_token[positions]]

    on_path = np.zeros(len(symbols), bool)
    starts, ends = offsets[:-1], offsets[1:]
    while len(unfinished := np.flatnonzero(starts < ends)):
        starts = starts[unfinished]
        ends = ends[unfinished]
        on_path[ends - 1] = True
        ends = ends - trie.length[last_token[ends - 1]]
    return last_token[on_path], lengths_to_offsets(on_path)[offsets]


def _advance_single_word(
    transitions: TransitionTable, trie: ReverseTokenTrie, last_token: np.ndarray
) -> None:
    """Run the forward pass of ``find_accepted_paths`` in place for one unusually long word."""
    tables = last_token, transitions.target, trie.length, trie.next_shorter
    (last, target, length, next_shorter), has_transition = map(
        memoryview, tables
    ), lru_cache(2**16)(transitions.exist)

    def state_at(position: int) -> int:
        return START_STATE if position < 0 else target[last[position]]

    for position, token in enumerate(last):
        while not has_transition(state_at(position - length[token]), token):
            token = last[position] = next_shorter[token]
