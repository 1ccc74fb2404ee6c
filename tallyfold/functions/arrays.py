"""Column expressions for numeric arrays: validation, scoring and distances."""

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfold.functions.numbers import safe_divide


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than per array element that ``body`` iterates over."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def once(value: Column) -> Column:
    """Wrap an expensive expression so that downstream filters and projections reuse it instead of recomputing it."""
    return F.explode(F.array(value))


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build a constant array that the planner sees as a single literal, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def search_sorted(sorted_values: Column, value: Column, max_length: int) -> Column:
    """Count the elements of an ascending array that are at most ``value``, using binary search."""

    def bisect(offset: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_values, offset + step - 1) <= value, offset + step
        ).otherwise(offset)

    return F.aggregate(
        F.lit([2**power for power in reversed(range(max_length.bit_length() or 1))]),
        F.lit(0),
        bisect,
    )


def prefix_sums(values: Column) -> Column:
    """Compute an array's prefix sums. Doubling the stride each pass is O(n log n), whereas appending is O(n^2)."""

    def scan_step(sums: Column, power: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), power)
        return F.transform(
            sums,
            lambda total, index: total
            + F.coalesce(F.get(sums, index - stride), F.lit(0)),
        )

    def scan(initial: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(initial) + 1).cast("int")),
            initial,
            scan_step,
        )

    return let(values, scan)


def all_finite(values: Column) -> Column:
    """Check that an array is non-empty and has no null, NaN or infinite values. Never returns null."""
    infinity = F.lit(math.inf).cast("float")
    # array_contains returns null if there is a null element and no match, and array_max orders NaN above infinity.
    is_finite = ~F.array_contains(values, -infinity) & (F.array_max(values) < infinity)
    return F.coalesce(is_finite, F.lit(False))


def is_valid_vector(values: Column, length: Column | int) -> Column:
    """Check that an array consists of exactly ``length`` finite values. Never returns null."""
    return all_finite(values) & (F.size(values) == length)


def argmax(scores: Column, tolerance: float = 0.0) -> Column:
    """Return the first 0-based index whose score is within ``tolerance`` of the maximum."""
    if not tolerance:
        return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")
    near_best = let(
        F.array_max(scores),
        lambda best: F.transform(scores, lambda score: best - score <= tolerance),
    )
    return (F.array_position(near_best, True) - 1).cast("int")


def array_sum(values: Column) -> Column:
    """Sum an array in double precision."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two arrays in double precision."""
    return array_sum(F.zip_with(left, right, lambda a, b: a.cast("double") * b))


def squared_distance(left: Column, right: Column) -> Column:
    """Return the squared Euclidean distance, or null if the array lengths differ."""
    return array_sum(
        F.zip_with(
            left, right, lambda a, b: (a.cast("double") - b) * (a.cast("double") - b)
        )
    )


def log_softmax(logits: Column) -> Column:
    """Compute class log-probabilities, subtracting the maximum logit to avoid overflow."""

    def subtract(values: Column, scalar: Column) -> Column:
        return let(
            scalar, lambda shift: F.transform(values, lambda value: value - shift)
        )

    def normalize(shifted: Column) -> Column:
        return subtract(
            shifted, F.log(array_sum(F.transform(shifted, lambda value: F.exp(value))))
        )

    return let(
        logits.cast("array<double>"),
        lambda raw: let(subtract(raw, F.array_max(raw)), normalize),
    )


def softmax(logits: Column) -> Column:
    """Convert logits to class probabilities that sum to 1."""
    return F.transform(log_softmax(logits), lambda value: F.exp(value))


def sigmoid(logit: Column) -> Column:
    """Convert a logit to a probability."""
    return 1.0 / (1.0 + F.exp(-logit))


def binary_cross_entropy(logit: Column, target: Column) -> Column:
    """Compute the log loss of ``sigmoid(logit)`` against a 0/1 target. The result is finite for any finite logit."""
    return (
        F.greatest(logit, F.lit(0.0)) - logit * target + F.log1p(F.exp(-F.abs(logit)))
    )


def decode_scores(logits: Column, multilabel: bool = False) -> Column:
    """Return a struct of ``probabilities`` (softmax, or per-label sigmoid) and the argmax class as ``prediction``."""
    probabilities = (
        F.transform(logits, lambda logit: sigmoid(logit))
        if multilabel
        else softmax(logits)
    )
    return F.struct(
        probabilities.alias("probabilities"), argmax(logits).alias("prediction")
    )


def one_hot(index: Column, length: int) -> Column:
    """One-hot encode ``index`` as an array of ``length`` integers."""
    return F.array(*[(index == position).cast("int") for position in range(length)])


def to_space_delimited(values: Column | str) -> Column:
    """Format an array as a space-delimited string at full precision."""
    return F.array_join(
        (F.col(values) if isinstance(values, str) else values).cast("array<string>"),
        " ",
    )


def l2_normalize(vector: Column) -> Column:
    """Scale a vector to unit L2 norm. A zero vector stays zero."""
    return let(
        F.sqrt(dot(vector, vector)),
        lambda norm: F.transform(vector, lambda value: safe_divide(value, norm)),
    )
