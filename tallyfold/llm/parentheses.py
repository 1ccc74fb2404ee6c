"""Balanced-parentheses encoding of a forest, with a range min-max tree over the excess (Navarro and Sadakane, 2014).

A depth-first traversal opens a parenthesis on entering a node and closes it on leaving, so a subtree is a contiguous
bit range and a leaf is ``()``. The excess at a position is the number of unclosed parentheses there.
"""

import numpy as np

from tallyfold.llm.bits import WORD_BITS, RankBitVector

NO_PARENT = NOT_FOUND = -1


class Parentheses:
    """A bit vector of opening parentheses (``opens``), with heap-ordered trees of ``lowest`` and ``highest`` block excess."""

    def __init__(self, opens: np.ndarray):
        self.opens = RankBitVector(opens)
        self.leaves = RankBitVector(opens[:-1] & ~opens[1:])
        n_blocks = len(self.opens.words)
        self.first_block = 1 << (n_blocks - 1).bit_length()
        excess = self._excess_within(np.arange(n_blocks))
        self.lowest, self.highest = np.full(2 * self.first_block, len(opens)), np.full(
            2 * self.first_block, -1
        )
        for heap, reduce_fn in ((self.lowest, np.min), (self.highest, np.max)):
            heap[self.first_block :][:n_blocks] = reduce_fn(excess, axis=1)
            for level in (
                1 << power
                for power in reversed(range(self.first_block.bit_length() - 1))
            ):
                heap[level : 2 * level] = reduce_fn(
                    heap[2 * level : 4 * level].reshape(-1, 2), axis=1
                )

    @classmethod
    def of_forest(cls, parents: np.ndarray) -> tuple["Parentheses", np.ndarray]:
        """Encode a forest from its parent indices. Also return the position of each node's opening parenthesis."""
        children = [[] for _ in range(len(parents) + 1)]
        for node, parent in enumerate(parents.tolist()):
            children[parent].append(node)
        positions = np.empty(len(parents), np.int64)
        opens = []
        stack = children[NO_PARENT]
        while stack:
            if (node := stack.pop()) is not None:
                positions[node] = len(opens)
                stack += [None, *children[node]]
            opens.append(node is not None)
        return cls(np.array(opens, bool)), positions

    def find_close(self, positions: np.ndarray) -> np.ndarray:
        """Return the position of the matching closing parenthesis for each opening position.

        The match is the next position where the excess returns to its value before the opening parenthesis. If that is
        not in the same block, the search ascends the tree to the first range on the right that contains the target
        excess, then descends to the first block in that range that contains it.
        """
        targets, blocks = (
            2 * self.opens.rank(positions) - positions,
            positions // WORD_BITS,
        )
        closes = self._first_in_block(blocks, targets, positions % WORD_BITS)
        unresolved = np.flatnonzero(closes == NOT_FOUND)
        nodes, targets, ascending = (
            self.first_block + blocks[unresolved],
            targets[unresolved],
            np.ones(len(unresolved), bool),
        )

        def contains_target(ranges: np.ndarray) -> np.ndarray:
            return (self.lowest[ranges] <= targets) & (targets <= self.highest[ranges])

        while ascending.any():
            in_right_sibling = (nodes % 2 == 0) & contains_target(nodes | 1)
            nodes = np.where(
                ascending, np.where(in_right_sibling, nodes + 1, nodes // 2), nodes
            )
            ascending &= ~in_right_sibling
        while (is_internal := nodes < self.first_block).any():
            nodes = nodes << is_internal
            nodes += is_internal & ~contains_target(nodes)
        closes[unresolved] = self._first_in_block(
            nodes - self.first_block, targets, np.zeros_like(unresolved)
        )
        return closes

    def _first_in_block(
        self, blocks: np.ndarray, targets: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        hits = (self._excess_within(blocks) == targets[:, None]) & (
            np.arange(WORD_BITS) >= starts[:, None]
        )
        return np.where(
            hits.any(axis=1), blocks * WORD_BITS + hits.argmax(axis=1), NOT_FOUND
        )

    def _excess_within(self, blocks: np.ndarray) -> np.ndarray:
        """Return the excess after each bit, with one row per block."""
        bits = np.unpackbits(
            self.opens.words[blocks].view(np.uint8), bitorder="little"
        ).reshape(-1, WORD_BITS)
        start_excess = (2 * self.opens.before[blocks] - blocks * WORD_BITS).astype(
            np.int32
        )
        return start_excess[:, None] + (2 * bits.view(np.int8) - 1).cumsum(
            axis=1, dtype=np.int8
        )
