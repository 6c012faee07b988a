"""Detect squares (tandem repeats) ending at each word, using a suffix automaton with suffix links in a link-cut tree.

Each state is coloured with the last end position of its substrings. Appending a word assigns the new position to the
whole path from the new state to the root. This is a link-cut *access*, and the preferred paths it crosses are exactly
the segments that share a previous colour, amortised O(log n) of them (Sleator and Tarjan, "A data structure for dynamic
trees", 1983). The deepest state of a segment is the longest common suffix of the text and its prefix up to that colour.
If the distance between the two end positions is at most that length, the text ends in a square with that period.
"""

from array import array
from collections.abc import Hashable

# State 0 is a null sentinel, so links need no separate null check.
_NONE, _ROOT = 0, 1


class SquareAutomaton:
    """Online suffix automaton over words. Each word adds one or two states, most of which take 36 bytes."""

    def __init__(self) -> None:
        # Most states have a single transition, so a dict is allocated only for those with more.
        self._first_word: list[Hashable] = [None, None]
        self._further_moves: dict[int, dict[Hashable, int]] = {}
        self._first_target, self._longest, self._link = (
            array("i", [_NONE, _NONE]) for _ in range(3)
        )
        # Each preferred path is a splay tree keyed by depth. Its root stores the colour and the path-parent pointer.
        self._up, self._left, self._right, self._colour = (
            array("i", [_NONE, _NONE]) for _ in range(4)
        )
        self._last = _ROOT

    def append(self, word: Hashable) -> list[tuple[int, int]]:
        """Append a word and return ``(period, length)`` for each primitively rooted square that ends with it.

        ``length`` is the length of the longest suffix with that period, and ``period`` is that suffix's minimal period.
        """
        return self._access(self._extend(word))

    def _new_state(self, max_length: int, link: int, moves_of: int = _NONE) -> int:
        state = len(self._link)
        self._first_word.append(self._first_word[moves_of])
        self._first_target.append(self._first_target[moves_of])
        if moves_of in self._further_moves:
            self._further_moves[state] = dict(self._further_moves[moves_of])
        self._longest.append(max_length)
        self._link.append(link)
        for field in (self._up, self._left, self._right, self._colour):
            field.append(_NONE)
        return state

    def _move(self, state: int, word: Hashable) -> int:
        if self._first_word[state] == word:
            return self._first_target[state]
        return (
            self._further_moves[state].get(word, _NONE)
            if state in self._further_moves
            else _NONE
        )

    def _set_move(self, state: int, word: Hashable, target: int) -> None:
        if self._first_target[state] == _NONE or self._first_word[state] == word:
            self._first_word[state], self._first_target[state] = word, target
        else:
            self._further_moves.setdefault(state, {})[word] = target

    def _extend(self, word: Hashable) -> int:
        """Add a state for the full text, cloning the state of its longest repeated suffix if needed."""
        max_length, link = self._longest, self._link
        state = self._last
        new_state = self._last = self._new_state(max_length[state] + 1, _ROOT)
        while state and not (target := self._move(state, word)):
            self._set_move(state, word, new_state)
            state = link[state]
        if not state:
            return new_state
        link[new_state] = target
        if max_length[target] > max_length[state] + 1:
            clone = link[new_state] = link[target] = self._new_state(
                max_length[state] + 1, link[target], moves_of=target
            )
            while state and self._move(state, word) == target:
                self._set_move(state, word, clone)
                state = link[state]
            self._insert_above(clone, target)
        return new_state

    def _insert_above(self, clone: int, state: int) -> None:
        """Insert ``clone`` directly above ``state`` on its preferred path, so that it inherits the same colour."""
        self._splay(state)
        if left_child := self._left[state]:
            self._left[clone], self._up[left_child] = left_child, clone
        self._left[state], self._up[clone] = clone, state

    def _access(self, new_state: int) -> list[tuple[int, int]]:
        """Link a new state into the tree, recolour each segment of its path to the root, and return any squares."""
        max_length = self._longest
        up = self._up
        right = self._right
        colour = self._colour
        end_pos, squares = max_length[new_state], []
        child = new_state
        state = up[new_state] = self._link[new_state]
        while state:
            self._splay(state)
            period = end_pos - colour[state]
            if period <= max_length[state]:
                squares.append((period, max_length[state] + period))
            colour[right[state]] = colour[state]
            right[state] = child
            child, state = state, up[state]
        colour[child] = end_pos
        return squares

    def _splay(self, state: int) -> None:
        """Splay a state to the root of its splay tree and copy the colour from the previous root."""
        up = self._up
        left = self._left
        right = self._right
        root = state
        while state in (left[parent := up[state]], right[parent]):
            root, grandparent = parent, up[parent]
            if parent in (left[grandparent], right[grandparent]):
                root = grandparent
                self._rotate(
                    parent
                    if (left[grandparent] == parent) == (left[parent] == state)
                    else state
                )
            self._rotate(state)
        self._colour[state] = self._colour[root]

    def _rotate(self, state: int) -> None:
        """Rotate a state above its parent in the splay tree."""
        up = self._up
        left = self._left
        right = self._right
        parent = up[state]
        grandparent = up[state] = up[parent]
        if left[grandparent] == parent:
            left[grandparent] = state
        elif right[grandparent] == parent:
            right[grandparent] = state
        same_side, opposite_side = (
            (left, right) if left[parent] == state else (right, left)
        )
        inner_child = same_side[parent] = opposite_side[state]
        opposite_side[state], up[parent], up[inner_child] = parent, state, parent
