"""A DFA that accepts exactly the token sequences produced by byte-pair encoding (BPE).

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024). It
starts with one state that loops on every base symbol and applies one gadget per merge ``u v -> uv``, in order:

* for every arc ``u``, add an arc ``uv`` to the state that ``v`` leads to;
* redirect the arcs ``u`` to a new copy of their old target that has no arc ``v``.

All arcs with the same label lead to the same state, so the transition table only stores each state's missing arcs.
A state without ``v`` also never gains the arcs that later gadgets derive from ``v``. Tokens are numbered so that
these form a contiguous interval of columns, and each row of the table is a short sorted list of intervals.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence

import numpy as np

from pagetide.llm.words import sizes_to_offsets

# A symbol is a byte value, with this flag set on the last byte of a word.
WORD_END = 256
START_STATE = 0

_NUM_SYMBOLS = 2 * WORD_END
# Sentinel for "no token". Arrays indexed by token reserve their last entry for it.
_NONE = -1
# With this many unfinished words or fewer, a scalar loop is faster than vectorised operations.
_SMALL_BATCH_WORDS = 32


class TokenAutomaton:
    """A BPE automaton built from ``base``, which maps each symbol to its token, and ``(u, v, uv)`` token ``merges``.

    Raises ``ValueError`` unless every merge creates a new token from two previously defined tokens.
    """

    def __init__(self, base: Mapping[int, int], merges: Sequence[tuple[int, int, int]]):
        self._word_end = WORD_END if WORD_END in base else 0
        token_symbols = {token: (symbol,) for symbol, token in base.items()}
        for left, right, merged in merges:
            if (
                merged in token_symbols
                or left not in token_symbols
                or right not in token_symbols
            ):
                raise ValueError(
                    f"The merge into token {merged} repeats a token or comes before its parts."
                )
            token_symbols[merged] = token_symbols[left] + token_symbols[right]

        self._size = max(token_symbols) + 2
        columns, extents = _assign_column_indices(
            list(base.values()), merges, self._size
        )
        targets = _apply_gadgets(list(base.values()), merges, columns, extents)
        self._columns = np.array(columns)
        self._store_table(targets)
        self._store_labels({token_symbols[token]: token for token in targets})

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return whether each state has an arc labelled with the corresponding token."""
        flat_idx = (states * self._size + self._columns[tokens]).astype(
            self._gaps.dtype
        )
        return np.searchsorted(self._gaps, flat_idx, side="right") & 1 == 0

    def accepts(self, tokens: Sequence[int]) -> bool:
        """Return whether the automaton accepts ``tokens``, meaning that BPE would produce exactly this sequence."""
        labels = np.array(tokens, int)
        return bool(
            self._lengths[labels].all()
            and self.has_arc(self._targets[[_NONE, *labels[:-1]]], labels).all()
        )

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated non-empty words, returning the tokens and each word's offset into them.

        The search is vectorised across words. Each follows the longest untried arc at its position, or backtracks if
        none remain. Every prefix has exactly one path, so no arc is tried twice and the search runs in linear time.
        """
        candidates = self._longest_labels(data, offsets)
        token_by_end = np.full(len(data), _NONE, np.int32)
        positions = offsets[:-1]
        starts = offsets[:-1]
        stops = offsets[1:]
        while len(positions) > _SMALL_BATCH_WORDS:
            previous = np.where(positions > starts, token_by_end[positions - 1], _NONE)
            tokens = candidates[positions]
            candidates[positions] = self._shorter[tokens]
            backtrack = tokens == _NONE
            advance = ~backtrack & self.has_arc(self._targets[previous], tokens)
            token_by_end[positions[backtrack] - 1] = _NONE
            positions = (
                positions
                + advance * self._lengths[tokens]
                - backtrack * self._lengths[previous]
            )
            token_by_end[positions[advance] - 1] = tokens[advance]
            active = positions < stops
            positions = positions[active]
            starts = starts[active]
            stops = stops[active]
        for position, start, stop in zip(
            positions.tolist(), starts.tolist(), stops.tolist()
        ):
            self._finish_word(candidates.data, token_by_end.data, position, start, stop)
        return (
            token_by_end[token_by_end != _NONE],
            sizes_to_offsets(token_by_end != _NONE)[offsets],
        )

    def _finish_word(
        self,
        candidates: memoryview,
        token_by_end: memoryview,
        position: int,
        start: int,
        stop: int,
    ) -> None:
        """Finish encoding a single word with a scalar version of the search in ``encode``."""
        gaps = self._gaps.data
        columns = self._columns.data
        targets = self._targets.data
        fallbacks = self._shorter.data
        lengths = self._lengths.data
        while position < stop:
            previous = token_by_end[position - 1] if position > start else _NONE
            token = candidates[position]
            candidates[position] = fallbacks[token]
            if token == _NONE:
                token_by_end[position - 1] = _NONE
                position -= lengths[previous]
            elif (
                not bisect_right(gaps, targets[previous] * self._size + columns[token])
                & 1
            ):
                position += lengths[token]
                token_by_end[position - 1] = token

    def _longest_labels(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find the longest matching token at each byte position, without crossing a word boundary."""
        symbols = data.astype(np.int64)
        is_last = np.zeros(len(data), bool)
        symbols[offsets[1:] - 1] |= self._word_end
        is_last[offsets[1:] - 1] = True
        longest_match = np.empty(len(data), np.int32)
        cursors = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        depth = 0
        while len(cursors):
            branches = nodes * _NUM_SYMBOLS + symbols[cursors]
            rank_bits = self._branch_bits[branches >> 6] << 63 - (branches & 63)
            hits = np.flatnonzero(rank_bits < 0)
            cursors = cursors[hits]
            nodes = self._branches_before[branches[hits] >> 6] + np.bitwise_count(
                rank_bits[hits].view(np.uint64)
            )
            longest_match[cursors - depth] = self._node_labels[nodes]
            active = ~is_last[cursors]
            cursors = cursors[active] + 1
            nodes = nodes[active]
            depth = depth + 1
        return longest_match

    def _store_table(self, targets: Mapping[int, array]) -> None:
        """Number the distinct states and flatten the transition table, so that a lookup is one binary search."""
        states = {b"": START_STATE}
        self._targets = np.full(self._size, START_STATE)
        self._targets[list(targets)] = [
            states.setdefault(gaps.tobytes(), len(states)) for gaps in targets.values()
        ]
        dtype = np.min_scalar_type(len(states) * self._size).type
        rows = [
            np.frombuffer(gaps, np.intc).astype(dtype) + dtype(state * self._size)
            for gaps, state in states.items()
        ]
        self._gaps = np.concatenate(rows)

    def _store_labels(self, labels: Mapping[tuple[int, ...], int]) -> None:
        """Build a bitmap trie of the labels' symbols, one bit per possible branch. The nth set bit leads to node n."""
        prefixes = {
            label[:length] for label in labels for length in range(len(label) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(sorted(sorted(prefixes), key=len))
        }
        longest_match, branches = [_NONE], []
        for prefix in list(nodes)[1:]:
            longest_match.append(labels.get(prefix, longest_match[nodes[prefix[:-1]]]))
            branches.append(nodes[prefix[:-1]] * _NUM_SYMBOLS + prefix[-1])
        self._node_labels = np.array(longest_match, np.int32)
        self._branch_bits = np.zeros(len(nodes) * _NUM_SYMBOLS // 64, np.int64)
        np.bitwise_or.at(
            self._branch_bits, np.array(branches) >> 6, 1 << (np.array(branches) & 63)
        )
        self._branches_before = sizes_to_offsets(
            np.bitwise_count(self._branch_bits.view(np.uint64))
        ).astype(np.int32)

        self._shorter, self._lengths = np.full(self._size, _NONE), np.zeros(
            self._size, np.int64
        )
        self._shorter[list(labels.values())] = [
            longest_match[nodes[label[:-1]]] for label in labels
        ]
        self._lengths[list(labels.values())] = [len(label) for label in labels]


def _apply_gadgets(
    base_tokens: list[int],
    merges: Sequence[tuple[int, int, int]],
    columns: list[int],
    extents: list[int],
) -> dict[int, array]:
    """Return the target state of each arc label, represented by the bounds of its missing column intervals."""
    targets = dict.fromkeys(base_tokens, array("i"))
    extents = list(extents)
    for left, right, merged in merges:
        low = columns[right]
        high = columns[right] + extents[right]
        extents[left] -= extents[merged]
        if (
            left in targets
            and right in targets
            and not bisect_right(targets[left], low) & 1
        ):
            targets[merged], gaps = targets[right], targets[left]
            low_idx = bisect_left(gaps, low)
            high_idx = bisect_right(gaps, high)
            bounds = array(
                "i", [low] * (low_idx % 2 == 0) + [high] * (high_idx % 2 == 0)
            )
            targets[left] = gaps[:low_idx] + bounds + gaps[high_idx:]
    return targets


def _assign_column_indices(
    base_tokens: list[int], merges: Sequence[tuple[int, int, int]], size: int
) -> tuple[list, list]:
    """Return each token's column index and the number of columns spanned by the token and its right extensions.

    Extensions follow their token in reverse merge order. At every merge step, a token and all tokens still to be
    derived from it therefore occupy contiguous columns.
    """
    extents = [1] * size
    for left, _, merged in reversed(merges):
        extents[left] += extents[merged]
    columns = [0] * size
    free_end = [0] * size
    next_column = 0
    for token in base_tokens:
        columns[token] = next_column
        free_end[token] = next_column = next_column + extents[token]
    for left, _, merged in merges:
        free_end[merged] = free_end[left]
        columns[merged] = free_end[left] = free_end[left] - extents[merged]
    return columns, extents
