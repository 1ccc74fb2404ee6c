"""A minimal acyclic finite-state transducer (FST) mapping sorted terms to ordinals and back (Daciuk et al., 2000).

Terms share prefixes as in a trie, and also share suffixes because equivalent states are merged. An arc's output is
the number of terms skipped by following it, so the outputs along a term's path sum to that term's index in sorted
order.
"""

from collections.abc import Iterable
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa

ABSENT = -1
TRANSDUCER_SCHEMA = (
    "arcs array<long>, targets array<int>, outputs array<int>, final array<boolean>"
)


@dataclass(frozen=True)
class Transducer:
    """Array-backed FST. ``arcs`` holds sorted ``256 * state + byte`` keys, then a sentinel. The start state is last."""

    arcs: np.ndarray
    targets: np.ndarray
    outputs: np.ndarray
    final: np.ndarray

    @classmethod
    def build(cls, terms: Iterable[bytes]) -> "Transducer":
        """Build from sorted, unique terms in one pass, minimizing each term's states past the prefix shared with the next."""
        # A state is stored as its final flag, followed by the byte and target of each arc.
        registry, path, prev_term = {}, [[False]], None

        def minimize_suffix(depth: int) -> None:
            while len(path) > depth + 1:
                state = registry.setdefault(tuple(path.pop()), len(registry))
                path[-1] += prev_term[len(path) - 1], state

        for term in terms:
            if prev_term is not None and term <= prev_term:
                raise ValueError("The terms must be sorted and different.")
            minimize_suffix(
                next(
                    (
                        i
                        for i, pair in enumerate(zip(term, prev_term or b""))
                        if pair[0] != pair[1]
                    ),
                    len(path),
                )
            )
            path += [[False] for _ in term[len(path) - 1 :]]
            path[-1][0], prev_term = True, term
        minimize_suffix(0)

        states = [*registry, path[0]]
        arcs = []
        n_accepted = []
        for state_id, state in enumerate(states):
            n_skipped = int(state[0])
            for byte, target in zip(state[1::2], state[2::2]):
                arcs.append((256 * state_id + byte, target, n_skipped))
                n_skipped += n_accepted[target]
            n_accepted.append(n_skipped)
        arc_keys, targets, outputs = np.array(
            [*arcs, (256 * len(states), 0, 0)]
        ).T.copy()
        return cls(
            arc_keys,
            targets.astype(np.int32),
            outputs.astype(np.int32),
            np.array([s[0] for s in states]),
        )

    @classmethod
    def of_row(cls, rows: pa.Table | pa.RecordBatch, row_index: int) -> "Transducer":
        """Deserialize a transducer from a row in the format produced by ``as_row``."""
        return cls(
            *(
                rows[field.name][row_index].values.to_numpy(zero_copy_only=False)
                for field in fields(cls)
            )
        )

    def as_row(self) -> dict[str, list[np.ndarray]]:
        """Serialize to the columns of a single-row table matching ``TRANSDUCER_SCHEMA``."""
        return {field.name: [getattr(self, field.name)] for field in fields(self)}

    def ordinals(self, terms: pa.Array) -> np.ndarray:
        """Return each term's ordinal or ``ABSENT``. Traversal is vectorized, and a term stops at its first missing arc."""
        terms = terms.cast(pa.large_binary())
        offsets = np.frombuffer(terms.buffers()[1], np.int64)[terms.offset :][
            : len(terms) + 1
        ]
        data = np.frombuffer(terms.buffers()[2] or b" ", np.uint8)
        result = np.full(len(terms), ABSENT)
        active = np.arange(len(terms))
        positions = offsets[:-1]
        states = np.full(len(terms), len(self.final) - 1)
        output_sums = np.zeros(len(terms), np.int64)
        while len(active):
            at_end = positions == offsets[active + 1]
            accepted = at_end & self.final[states]
            result[active[accepted]] = output_sums[accepted]
            arc_keys = 256 * states.astype(np.int64) + data.take(positions, mode="clip")
            arc_indices = self.arcs.searchsorted(arc_keys)
            matched = np.flatnonzero(~at_end & (self.arcs[arc_indices] == arc_keys))
            active = active[matched]
            positions = positions[matched] + 1
            arc_indices = arc_indices[matched]
            states = self.targets[arc_indices]
            output_sums = output_sums[matched] + self.outputs[arc_indices]
        return result

    def term(self, ordinal: int) -> bytes:
        """Return the term for the given ordinal."""
        state = len(self.final) - 1
        term_bytes = bytearray()
        while ordinal or not self.final[state]:
            start, end = self.arcs.searchsorted([256 * state, 256 * (state + 1)])
            arc_index = (
                start + self.outputs[start:end].searchsorted(ordinal, "right") - 1
            )
            term_bytes.append(self.arcs[arc_index] % 256)
            state = int(self.targets[arc_index])
            ordinal = ordinal - self.outputs[arc_index]
        return bytes(term_bytes)
