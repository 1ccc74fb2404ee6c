"""The configuration linear program (LP) for bin packing (Gilmore and Gomory, 1961), solved by multiplicative weights.

A configuration is one way to fill a sequence. The LP chooses each configuration's usage so that the demand for every
length is covered by as few sequences as possible. Each length has a dual price, which is scaled up while the length is
under-covered and down while it is over-covered. A configuration's usage is scaled up while its value, the total price of
its pieces, exceeds the unit cost of a sequence. New configurations come from column generation: a knapsack problem over
the prices, solved by dynamic programming.

The running time depends only on the capacity, not on the number of pieces.
"""

import logging
import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from itertools import islice

import numpy as np

log = logging.getLogger(__name__)

# (length, copies) pairs, sorted by descending length.
Configuration = tuple[tuple[int, int], ...]
# (configuration, sequence count) pairs.
Plan = list[tuple[Configuration, int]]

# Primal-dual updates per pricing round, and pricing rounds per rounding trial.
STEPS_PER_ROUND, ROUNDS_PER_TRIAL = 60, 5
# The product of the two step sizes must stay below 1 for the updates to converge.
USE_STEP, PRICE_STEP = 8.0, 0.08
# A configuration's initial usage and pruning threshold, as fractions of the usage that its scarcest length allows.
ENTRY_SHARE, EXIT_SHARE = 1e-3, 1e-7
# Minimum relative drop in sequence count for a trial to count as progress. Usage this close below an integer rounds up.
TOLERANCE = 1e-4


def plan_packing(
    histogram: Mapping[int, int],
    capacity: int,
    patience: int = 6,
    max_trials: int = 200,
) -> Plan:
    """Return a plan that packs exactly the pieces in ``histogram``, which maps lengths from 1 to ``capacity`` to counts.

    The LP solution is rounded periodically as it improves, and the plan with the fewest sequences is kept. The search
    stops at the proven lower bound, or after ``patience`` trials without progress. Reaching ``max_trials`` is logged.
    """
    if max_trials < 1:
        raise ValueError("Packing needs at least one trial.")
    if not histogram:
        return []
    best_plan = []
    best_count = math.inf
    baseline = math.inf
    n_stalled = 0
    trials = islice(
        solve_program(histogram, capacity), ROUNDS_PER_TRIAL - 1, None, ROUNDS_PER_TRIAL
    )
    for solution, lower_bound in islice(trials, max_trials):
        plan = round_solution(solution, histogram, capacity)
        if (n_sequences := sum(count for _, count in plan)) < best_count:
            best_plan, best_count = plan, n_sequences
        baseline, n_stalled = (
            (best_count, 0)
            if best_count < baseline * (1 - TOLERANCE)
            else (baseline, n_stalled + 1)
        )
        if best_count <= lower_bound or n_stalled >= patience:
            break
    else:
        log.warning("The packing was still improving after %d trials.", max_trials)
    log.info(
        "Packed into %d sequences; no packing has fewer than %d.",
        best_count,
        lower_bound,
    )
    return best_plan


def round_solution(
    solution: Mapping[Configuration, float], histogram: Mapping[int, int], capacity: int
) -> Plan:
    """Round a fractional solution in two ways and return the plan with fewer sequences.

    The first rounds every usage down. The second then rounds up, largest remainder first, while enough pieces remain.
    Both pack the leftover pieces with best-fit decreasing.
    """
    remaining, rounded = dict(histogram), []

    def allocate(configuration: Configuration, requested: int) -> None:
        if requested and (
            count := min(
                requested,
                *(remaining[length] // copies for length, copies in configuration),
            )
        ):
            rounded.append((configuration, count))
            for length, copies in configuration:
                remaining[length] -= count * copies

    for configuration in sorted(solution, key=solution.get, reverse=True):
        allocate(configuration, math.floor(solution[configuration] + TOLERANCE))
    rounded_down = best_fit_decreasing(remaining, capacity, rounded)
    for configuration in sorted(
        solution,
        key=lambda candidate: (solution[candidate] + TOLERANCE) % 1,
        reverse=True,
    ):
        allocate(configuration, 1)
    return min(
        rounded_down,
        best_fit_decreasing(remaining, capacity, rounded),
        key=lambda plan: sum(count for _, count in plan),
    )


def solve_program(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[dict[Configuration, float], int]]:
    """Yield the fractional solution and a lower bound on the sequence count after each pricing round, indefinitely."""
    demand = np.zeros(capacity + 1)
    demand[list(histogram)] = list(histogram.values())
    sizes = np.arange(capacity + 1) / capacity
    prices = np.where(demand > 0, sizes, 0.0)
    lower_bound = 0.0
    solution = defaultdict(float)
    for configuration, count in best_fit_decreasing(histogram, capacity):
        solution[configuration] += count
    while True:
        candidates, max_value = price_configurations(prices)
        # Scaling the prices so that no configuration's value exceeds 1 makes them dual feasible.
        lower_bound = max(lower_bound, prices @ demand / max_value)
        solution, prices, coverage = _primal_dual_update(
            {**dict.fromkeys(candidates, 0.0), **solution}, prices, demand
        )
        yield solution, math.ceil(lower_bound * (1 - 1e-12))


def price_configurations(prices: np.ndarray) -> tuple[list[Configuration], float]:
    """Solve the knapsack pricing problem and return the candidate configurations and the maximum value.

    Each length with a positive price contributes its highest-value configuration, if that value is at least 1.
    """
    capacity = len(prices) - 1
    best_value = np.zeros(capacity + 1)
    last_piece = [0] * (capacity + 1)
    for space in range(1, capacity + 1):
        values = prices[space:0:-1] + best_value[:space]
        best_value[space] = values.max()
        last_piece[space] = space - int(np.argmax(values >= best_value[space] - 1e-12))
    candidates, is_priced = [], (prices > 0).tolist()
    for length in np.flatnonzero(
        (prices > 0) & (prices + best_value[::-1] >= 1 - 1e-9)
    ).tolist():
        pieces, space = [(length, 1)], capacity - length
        while space:
            if is_priced[last_piece[space]]:
                pieces.append((last_piece[space], 1))
            space -= last_piece[space]
        candidates.append(_normalize_configuration(pieces))
    return candidates, best_value[capacity]


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int, initial_plan: Plan = ()
) -> Plan:
    """Pack pieces, longest first, into the fullest sequences they fit in. Identical sequences are filled in bulk."""
    bins_by_space = [[] for _ in range(capacity + 1)]

    def add_bins(configuration: Configuration, count: int) -> None:
        if count:
            bins_by_space[
                capacity - sum(length * copies for length, copies in configuration)
            ].append((configuration, count))

    for configuration, count in [((), sum(histogram.values())), *initial_plan]:
        add_bins(configuration, count)
    for length, remaining in sorted(histogram.items(), reverse=True):
        space = length
        while remaining:
            while not bins_by_space[space]:
                space += 1
            configuration, count = bins_by_space[space].pop()
            copies = min(space // length, remaining)
            n_filled = min(count, remaining // copies)
            add_bins(configuration, count - n_filled)
            add_bins(
                _normalize_configuration([*configuration, (length, copies)]), n_filled
            )
            remaining -= n_filled * copies
    return [entry for entries in bins_by_space[:capacity] for entry in entries]


def _primal_dual_update(
    solution: Mapping[Configuration, float], prices: np.ndarray, demand: np.ndarray
) -> tuple[dict[Configuration, float], np.ndarray, np.ndarray]:
    """Alternate usage and price updates. Prices use coverage extrapolated one step ahead to prevent oscillation."""
    entries = [
        (column, *piece)
        for column, configuration in enumerate(solution)
        for piece in configuration
    ]
    columns, lengths, copies = np.array(entries).T
    max_usage = np.full(len(solution), np.inf)
    np.minimum.at(max_usage, columns, demand[lengths] / copies)
    usage = np.fromiter(solution.values(), float)
    is_new = usage == 0
    contention = np.bincount(lengths, is_new[columns], len(demand)) * ENTRY_SHARE * 10
    damping = np.ones(len(solution))
    np.maximum.at(damping, columns, contention[lengths])
    usage[is_new] = (ENTRY_SHARE * max_usage / damping)[is_new]

    coverage = np.bincount(lengths, usage[columns] * copies, len(demand))
    for _ in range(STEPS_PER_ROUND):
        values = np.bincount(columns, prices[lengths] * copies)
        usage = np.minimum(
            usage * np.exp(np.clip(USE_STEP * (values - 1), -1, 1)), 2 * max_usage
        )
        prev_coverage = coverage
        coverage = np.bincount(lengths, usage[columns] * copies, len(demand))
        prices = prices * np.exp(
            PRICE_STEP
            * np.clip(1 - (2 * coverage - prev_coverage) / np.maximum(demand, 1), -2, 2)
        )
    pruned_solution = {
        configuration: u
        for configuration, u, limit in zip(solution, usage.tolist(), max_usage)
        if u > EXIT_SHARE * limit
    }
    return pruned_solution, prices, coverage


def _normalize_configuration(pieces: list[tuple[int, int]]) -> Configuration:
    copies_by_length = Counter()
    for length, copies in pieces:
        copies_by_length[length] += copies
    return tuple(sorted(copies_by_length.items(), reverse=True))
