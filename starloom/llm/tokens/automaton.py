"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE can produce (Berglund, Martens
and van der Merwe, "Constructing a BPE Tokenization DFA", 2024).

Construction starts from one state with a self-loop for each byte. Merges ``left + right -> merged`` are applied in
order: every path ``left, right`` gets a direct transition on ``merged``, and transitions on ``left`` are redirected to
a copy of their target state that has no transition on ``right``.

Two invariants keep the tables small. All transitions on the same token share a target state, and a state has a
transition on ``merged`` if and only if it had one on ``left`` when the merge was applied. With a suitable column order,
the transitions removed from a copied state, including those of later merges, therefore form one contiguous range.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Collection, Sequence
from dataclasses import dataclass

Merge = tuple[int, int, int]

START_STATE = 0
_NONE = -1


@dataclass(frozen=True)
class TokenAutomaton:
    """A BPE tokenization DFA with integer states and transitions labelled by token id.

    ``gaps[state]`` holds the boundaries of the column ranges in which the state has no transition. ``column``,
    ``target`` and ``labels`` give each token's transition table column, target state and bytes. ``longest`` maps each
    label prefix to the longest token it starts with, and ``shorter`` maps a token to the longest token that is a proper
    prefix of it.
    """

    labels: Sequence[bytes]
    column: list[int]
    target: dict[int, int]
    gaps: dict[int, array]
    longest: dict[bytes, int]
    shorter: list[int]

    def step(self, state: int, token: int) -> int | None:
        """Return the next state for ``token``, or ``None`` if there is no such transition."""
        return (
            None
            if bisect_right(self.gaps[state], self.column[token]) & 1
            else self.target.get(token)
        )

    def encode(self, word: bytes) -> list[int]:
        """Return the token ids on the unique path from the start state that matches ``word``.

        Longer tokens are tried first. At most one path matches any prefix, so no position is reached twice, and the
        running time is linear in the word length despite backtracking.
        """
        path, states, position = [], [START_STATE], 0
        while position < len(word):
            token = self._longest_at(word, position)
            while token == _NONE or (state := self.step(states[-1], token)) is None:
                if token == _NONE:
                    token = path.pop()
                    states.pop()
                    position -= len(self.labels[token])
                token = self.shorter[token]
            path.append(token)
            states.append(state)
            position += len(self.labels[token])
        return path

    def _longest_at(self, word: bytes, position: int) -> int:
        end = position + 2
        while end <= len(word) and word[position:end] in self.longest:
            end += 1
        return self.longest[word[position : end - 1]]


def compile_merges(
    labels: Sequence[bytes], byte_tokens: Sequence[int], merges: Sequence[Merge]
) -> TokenAutomaton:
    """Build the automaton from ``merges``, given as ``(left, right, merged)`` ids in descending priority order.

    A merge has no effect if earlier merges never leave its two tokens adjacent.
    """
    known_tokens = set(byte_tokens)
    for left, right, merged in merges:
        if (
            left not in known_tokens
            or right not in known_tokens
            or merged in known_tokens
        ):
            raise ValueError(
                f"The merge that makes token {merged} must join two earlier tokens into a new one."
            )
        known_tokens.add(merged)

    column, subtree_end = _columns(len(labels), byte_tokens, merges)
    target = dict.fromkeys(byte_tokens, START_STATE)
    gaps = [array("H" if len(labels) < 2**16 else "I")]
    for left, right, merged in merges:
        if (
            left in target
            and right in target
            and not bisect_right(gaps[target[left]], column[right]) & 1
        ):
            target[merged] = target[right]
            gaps.append(
                _merge_gap(gaps[target[left]], column[right], subtree_end[right])
            )
            target[left] = len(gaps) - 1
        subtree_end[left] = column[merged]
    reachable_gaps = {state: gaps[state] for state in {START_STATE, *target.values()}}
    return TokenAutomaton(
        labels,
        column,
        target,
        reachable_gaps,
        *_build_prefix_tables(labels, target.keys()),
    )


def _columns(
    n_labels: int, byte_tokens: Sequence[int], merges: Sequence[Merge]
) -> tuple[list[int], list[int]]:
    """Return each token's column and the exclusive end of its subtree's column range.

    A token's children are the results of merges that use it as the left operand. Its descendants occupy the columns
    immediately after it, latest merge first.
    """
    subtree_sizes = [1] * n_labels
    for left, _, merged in reversed(merges):
        subtree_sizes[left] += subtree_sizes[merged]
    column = [0] * n_labels
    free_end = [0] * n_labels
    next_column = 0
    for token in byte_tokens:
        column[token] = next_column
        next_column = free_end[token] = next_column + subtree_sizes[token]
    for left, _, merged in merges:
        free_end[merged] = free_end[left]
        column[merged] = free_end[left] = free_end[left] - subtree_sizes[merged]
    return column, [start + size for start, size in zip(column, subtree_sizes)]


def _merge_gap(boundaries: array, start: int, end: int) -> array:
    """Return the union of ``[start, end)`` and the intervals defined by ``boundaries``."""
    start_index = bisect_left(boundaries, start)
    end_index = bisect_right(boundaries, end)
    new_boundaries = [
        boundary
        for boundary, index in ((start, start_index), (end, end_index))
        if index % 2 == 0
    ]
    return (
        boundaries[:start_index]
        + array(boundaries.typecode, new_boundaries)
        + boundaries[end_index:]
    )


def _build_prefix_tables(
    labels: Sequence[bytes], tokens: Collection[int]
) -> tuple[dict[bytes, int], list[int]]:
    longest = {labels[token]: token for token in tokens}
    shorter = [_NONE] * len(labels)
    for token in tokens:
        for end in range(1, len(labels[token])):
            shorter[token] = longest.setdefault(labels[token][:end], shorter[token])
    return longest, shorter
