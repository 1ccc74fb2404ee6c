"""Training losses, computed as metrics over stored predictions.

Every loss is a function of a few per-class sums. ``evaluate`` explodes each row into one cell per class, sums the
terms of all requested losses in one partial aggregation, and computes the losses from the small result. A cell is a
(row, class) pair with the columns ``class_id``, ``score`` (as stored), ``log_p`` (log-softmax) and ``target`` (0 or 1).
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyfold.functions.arrays import (
    array_sum,
    binary_cross_entropy,
    log_softmax,
    sigmoid,
)
from tallyfold.functions.numbers import clamp

EPSILON = 1e-7
OVERLAP_MODES = ("binary", "multiclass", "multilabel")


@dataclass(frozen=True)
class Loss:
    """A loss defined by cell ``terms`` to sum per class and a ``value`` function that aggregates over the classes.

    ``value`` takes a struct of the per-class sums. Losses that are additive over rows also define ``per_cell``, which
    takes a cell struct and the number of classes and returns the cell's contribution to the row's loss.
    ``term_options`` lists the non-default options that affect the terms.
    """

    terms: Mapping[str, Column]
    value: Callable[[Column], Column]
    per_cell: Callable[[Column, Column], Column] | None = None
    term_options: tuple[str, ...] = ()


def cross_entropy() -> Loss:
    """Build the cross-entropy loss: the mean negative log-probability of the true class."""
    return Loss(
        _likelihood_terms(),
        lambda sums: F.try_divide(F.sum(sums["true_nll"]), F.max(sums["n"])),
        lambda cell, _: -cell["target"] * cell["log_p"],
    )


def focal_loss(
    gamma: float = 2.0, weights: Sequence[float] | None = None, normalize: bool = False
) -> Loss:
    """Build the focal loss: cross-entropy scaled by ``(1 - p) ** gamma`` (Lin et al., 2017).

    ``weights`` optionally weights each row by its true class. The sum is divided by the row count, or by the sum of
    the row weights if ``normalize`` is set.
    """

    def class_weight(cell: Column) -> Column:
        return cell["target"] * (
            1.0
            if weights is None
            else F.lit(list(map(float, weights)))[cell["class_id"]]
        )

    def per_cell(cell: Column, _: Column | None = None) -> Column:
        return (
            -class_weight(cell) * F.pow(-F.expm1(cell["log_p"]), gamma) * cell["log_p"]
        )

    return Loss(
        {"n": F.lit(1), "weight": class_weight(_cell()), "focal": per_cell(_cell())},
        lambda sums: F.try_divide(
            F.sum(sums["focal"]),
            F.sum(sums["weight"]) if normalize else F.max(sums["n"]),
        ),
        None if normalize else per_cell,
        _changed_options(gamma=gamma != 2, weights=weights is not None),
    )


def label_smoothing_loss(smoothing: float = 0.1) -> Loss:
    """Build a cross-entropy loss with target ``1 - smoothing`` for the true class and the rest split among others."""

    def value(sums: Column) -> Column:
        true_nll = F.sum(sums["true_nll"])
        other_nll = F.sum(sums["all_nll"] - sums["true_nll"])
        smoothed_nll = (1 - smoothing) * true_nll + smoothing * F.try_divide(
            other_nll, F.count("*") - 1
        )
        return F.try_divide(smoothed_nll, F.max(sums["n"]))

    def per_cell(cell: Column, n_classes: Column) -> Column:
        off_target_weight = F.try_divide(F.lit(smoothing), n_classes - 1)
        return (
            -F.when(cell["target"] == 1, 1 - smoothing).otherwise(off_target_weight)
            * cell["log_p"]
        )

    return Loss(_likelihood_terms(), value, per_cell)


def soft_cross_entropy(smoothing: float = 0.1) -> Loss:
    """Build a cross-entropy loss with ``smoothing`` spread over all classes.

    Ignored rows contribute zero but still count in the denominator.
    """

    def value(sums: Column) -> Column:
        return (
            (1 - smoothing) * F.sum(sums["true_nll"])
            + smoothing * F.avg(sums["all_nll"])
        ) / F.max("n_rows")

    def per_cell(cell: Column, n_classes: Column) -> Column:
        return (
            -((1 - smoothing) * cell["target"] + smoothing / n_classes) * cell["log_p"]
        )

    return Loss(_likelihood_terms(), value, per_cell)


def soft_f1_loss(eps: float = EPSILON) -> Loss:
    """Build the soft F1 loss: one minus macro F1, computed from probabilities instead of hard predictions."""

    def value(sums: Column) -> Column:
        precision = sums["overlap"] / (sums["mass"] + eps)
        recall = sums["overlap"] / (sums["n_true"] + eps)
        return 1 - F.avg(
            clamp(2 * precision * recall / (precision + recall + eps), eps, 1 - eps)
        )

    return Loss(_overlap_terms("multiclass", from_logits=True), value)


def f1_focal_loss(
    weights: tuple[float, float] = (0.4, 0.6), gamma: float = 1.33
) -> Loss:
    """Build the weighted mean of ``soft_f1_loss`` and ``focal_loss``."""
    return _combine_losses(
        (weights[0] / sum(weights), soft_f1_loss()),
        (weights[1] / sum(weights), focal_loss(gamma)),
    )


def sigmoid_focal_loss(
    gamma: float = 2.0,
    alpha: float | None = None,
    reduced_threshold: float | None = None,
    normalized: bool = False,
    reduction: str = "mean",
) -> Loss:
    """Build a one-vs-rest focal loss, reduced over rows (``mean`` or ``sum``) and summed over classes.

    Positive cells are weighted by ``alpha`` and negative cells by ``1 - alpha``. If ``reduced_threshold`` is set, the
    focal term applies only where the probability of the target is at least that threshold. ``normalized`` divides
    each class's loss by the sum of its focal terms.
    """
    if reduction not in ("mean", "sum"):
        raise ValueError(
            f"Unknown reduction {reduction!r}; choose 'mean' or 'sum', or use row_losses for none."
        )

    def bce(cell: Column) -> Column:
        return binary_cross_entropy(cell["score"], cell["target"])

    def focal_term(cell: Column) -> Column:
        base_term = F.pow(-F.expm1(-bce(cell)), gamma)
        if reduced_threshold is None:
            return base_term
        return F.when(F.exp(-bce(cell)) < reduced_threshold, 1.0).otherwise(
            base_term / reduced_threshold**gamma
        )

    def per_cell(cell: Column, _: Column | None = None) -> Column:
        alpha_weight = (
            1.0
            if alpha is None
            else F.when(cell["target"] == 1, alpha).otherwise(1 - alpha)
        )
        return focal_term(cell) * bce(cell) * alpha_weight

    def value(sums: Column) -> Column:
        per_class = sums["sigmoid_focal"]
        if normalized:
            per_class = per_class / F.greatest(sums["damping"], F.lit(1e-6))
        return F.sum(
            F.try_divide(per_class, sums["n"]) if reduction == "mean" else per_class
        )

    terms = {"n": F.lit(1), "sigmoid_focal": per_cell(_cell())} | (
        {"damping": focal_term(_cell())} if normalized else {}
    )
    options = _changed_options(
        gamma=gamma != 2,
        alpha=alpha is not None,
        reduced_threshold=reduced_threshold is not None,
    )
    return Loss(terms, value, None if normalized else per_cell, options)


def dice_loss(
    mode: str = "multiclass",
    classes: Sequence[int] | None = None,
    log_loss: bool = False,
    from_logits: bool = True,
    smooth: float = 0.0,
) -> Loss:
    """Build the soft Dice loss, averaged over ``classes`` (all by default).

    The per-class loss is ``1 - score``, or ``-log(score)`` if ``log_loss`` is set. A class with no positive targets
    contributes zero but still counts in the mean.
    """

    def dice_score(sums: Column) -> Column:
        return (2 * sums["overlap"] + smooth) / F.greatest(
            sums["mass"] + sums["n_true"] + smooth, F.lit(EPSILON)
        )

    return _overlap_loss(dice_score, mode, classes, log_loss, from_logits)


def jaccard_loss(
    mode: str = "multiclass",
    classes: Sequence[int] | None = None,
    log_loss: bool = False,
    from_logits: bool = True,
    smooth: float = 0.0,
) -> Loss:
    """Build the Jaccard loss: like ``dice_loss``, with soft intersection over union (IoU) as the score."""

    def jaccard_score(sums: Column) -> Column:
        return (sums["overlap"] + smooth) / F.greatest(
            _union(sums) + smooth, F.lit(EPSILON)
        )

    return _overlap_loss(jaccard_score, mode, classes, log_loss, from_logits)


def soft_iou_loss(mode: str = "multiclass", from_logits: bool = False) -> Loss:
    """Build a loss of one minus the soft IoU pooled over all classes. Evaluate it per image, then average."""
    return Loss(
        _overlap_terms(mode, from_logits),
        lambda sums: 1 - F.try_divide(F.sum(sums["overlap"]), F.sum(_union(sums))),
        term_options=_changed_options(
            mode=mode != "multiclass", from_logits=not from_logits
        ),
    )


def focal_dice_loss() -> Loss:
    """Build the sum of ``sigmoid_focal_loss`` and multiclass ``dice_loss``."""
    return _combine_losses((1.0, sigmoid_focal_loss()), (1.0, dice_loss()))


NAMED_LOSSES = {
    "cross_entropy": cross_entropy,
    "focal": focal_loss,
    "label_smoothing": label_smoothing_loss,
    "soft_cross_entropy": soft_cross_entropy,
    "f1": soft_f1_loss,
    "f1_focal": f1_focal_loss,
    "sigmoid_focal": sigmoid_focal_loss,
    "dice": dice_loss,
    "jaccard": jaccard_loss,
    "focal_dice": focal_dice_loss,
}


def get_loss(name: str, **options) -> Loss:
    """Build the loss registered under ``name`` in ``NAMED_LOSSES``."""
    if name not in NAMED_LOSSES:
        raise ValueError(f"Unknown loss {name!r}; choose from {sorted(NAMED_LOSSES)}.")
    return NAMED_LOSSES[name](**options)


def evaluate(
    df: DataFrame,
    losses: Sequence[str] | Mapping[str, Loss],
    by: Sequence[str] = (),
    ignore_index: int | None = None,
) -> DataFrame:
    """Compute all losses in a single pass, returning one row per group with its row count ``n`` and a column per loss.

    ``df`` has ``logits`` and ``label`` columns: an array and a class index (multiclass), two arrays (multilabel) or two
    scalars (binary). Cells whose label is ``ignore_index`` contribute zero. Losses may be given by name.
    """
    losses = _resolve_losses(losses)

    def sum_terms(loss: Loss) -> Column:
        return F.struct(
            *[
                F.sum(F.when(F.col("counts"), term).otherwise(0)).alias(name)
                for name, term in loss.terms.items()
            ]
        )

    per_class = _cells(df, by, ignore_index).groupBy(*by, "class_id")
    per_class = per_class.agg(
        F.count("*").alias("n_rows"),
        *[sum_terms(loss).alias(name) for name, loss in losses.items()],
    )
    loss_exprs = [loss.value(F.col(name)).alias(name) for name, loss in losses.items()]
    return per_class.groupBy(*by).agg(F.max("n_rows").alias("n"), *loss_exprs)


def row_losses(
    df: DataFrame,
    losses: Sequence[str] | Mapping[str, Loss],
    ignore_index: int | None = None,
) -> DataFrame:
    """Add a column per loss with its unreduced per-row value, without a shuffle. See ``evaluate`` for the input schema.

    Losses that aggregate across rows, such as Dice or normalized losses, have no per-row value and are rejected.
    """
    losses = _resolve_losses(losses)
    if aggregate_only := [name for name, loss in losses.items() if not loss.per_cell]:
        raise ValueError(f"The losses {aggregate_only} have no value for a single row.")
    logits, get_label, get_target = _resolve_input_layout(df)

    def build_cell(log_p: Column, class_id: Column) -> Column:
        is_included = (
            F.lit(True) if ignore_index is None else get_label(class_id) != ignore_index
        )
        fields = {
            "score": logits[class_id].cast("double"),
            "log_p": log_p,
            "target": get_target(class_id),
        }
        return F.when(
            is_included,
            F.struct(
                class_id.alias("class_id"),
                *[v.alias(name) for name, v in fields.items()],
            ),
        )

    def sum_cell_losses(loss: Loss) -> Column:
        return array_sum(
            F.transform("_cells", lambda cell: loss.per_cell(cell, F.size(logits)))
        )

    cells_df = df.withColumn(
        "_cells", F.array_compact(F.transform(log_softmax(logits), build_cell))
    )
    return cells_df.withColumns(
        {name: sum_cell_losses(loss) for name, loss in losses.items()}
    ).drop("_cells")


def evaluate_partial_sums(
    partial_sums: DataFrame, losses: Mapping[str, Loss], by: Sequence[str]
) -> DataFrame:
    """Compute losses like ``evaluate`` from pre-aggregated terms: a ``sums`` struct per ``class_id`` and any grouping.

    The terms must have been computed with the default options, so losses that require other options are rejected.
    """
    terms = partial_sums.schema["sums"].dataType.names
    for name, loss in losses.items():
        if unsupported := [
            *loss.term_options,
            *(term for term in loss.terms if term not in terms),
        ]:
            raise ValueError(
                f"The sums were not formed for the {', '.join(unsupported)} of the loss {name!r}."
            )
    sums = F.struct(*[F.sum(F.col("sums")[name]).alias(name) for name in terms])
    per_class = (
        partial_sums.groupBy(*by, "class_id")
        .agg(sums.alias("sums"))
        .withColumn("n_rows", F.col("sums.n"))
    )
    loss_exprs = [
        loss.value(F.col("sums")).alias(name) for name, loss in losses.items()
    ]
    return per_class.groupBy(*by).agg(
        F.max("n_rows").cast("long").alias("n"), *loss_exprs
    )


def _cells(df: DataFrame, by: Sequence[str], ignore_index: int | None) -> DataFrame:
    logits, get_label, get_target = _resolve_input_layout(df)
    class_id = F.col("class_id")
    return df.select(
        "*", F.posexplode(log_softmax(logits)).alias("class_id", "log_p")
    ).select(
        *by,
        "class_id",
        "log_p",
        logits[class_id].cast("double").alias("score"),
        get_target(class_id).alias("target"),
        (
            F.lit(True) if ignore_index is None else get_label(class_id) != ignore_index
        ).alias("counts"),
    )


def _resolve_input_layout(
    df: DataFrame,
) -> tuple[Column, Callable[[Column], Column], Callable[[Column], Column]]:
    """Return the logits as an array column, plus functions that map a class ID to its raw label and its 0/1 target."""
    is_array = {
        name: isinstance(df.schema[name].dataType, ArrayType)
        for name in ("logits", "label")
    }

    def get_label(class_id: Column) -> Column:
        return F.col("label")[class_id] if is_array["label"] else F.col("label")

    def get_target(class_id: Column) -> Column:
        is_multiclass = is_array["logits"] and not is_array["label"]
        return (
            (F.col("label") == class_id if is_multiclass else get_label(class_id))
            .cast("int")
            .cast("double")
        )

    return (
        F.col("logits") if is_array["logits"] else F.array("logits"),
        get_label,
        get_target,
    )


def _likelihood_terms() -> dict[str, Column]:
    return {
        "n": F.lit(1),
        "true_nll": -F.col("target") * F.col("log_p"),
        "all_nll": -F.col("log_p"),
    }


def _overlap_terms(mode: str, from_logits: bool) -> dict[str, Column]:
    if mode not in OVERLAP_MODES:
        raise ValueError(f"Unknown mode {mode!r}; choose from {OVERLAP_MODES}.")
    probability = F.col("score")
    if from_logits:
        probability = F.exp("log_p") if mode == "multiclass" else sigmoid(probability)
    return {
        "n_true": F.col("target"),
        "mass": probability,
        "overlap": probability * F.col("target"),
    }


def _union(sums: Column) -> Column:
    return sums["mass"] + sums["n_true"] - sums["overlap"]


def _overlap_loss(
    score_fn: Callable[[Column], Column],
    mode: str,
    classes: Sequence[int] | None,
    log_loss: bool,
    from_logits: bool,
) -> Loss:
    def value(sums: Column) -> Column:
        loss = (
            -F.log(F.greatest(score_fn(sums), F.lit(EPSILON)))
            if log_loss
            else 1 - score_fn(sums)
        )
        loss = F.when(sums["n_true"] > 0, loss).otherwise(0.0)
        return F.avg(
            loss if classes is None else F.when(F.col("class_id").isin(*classes), loss)
        )

    options = _changed_options(mode=mode != "multiclass", from_logits=not from_logits)
    return Loss(_overlap_terms(mode, from_logits), value, term_options=options)


def _combine_losses(*components: tuple[float, Loss]) -> Loss:
    terms = {name: term for _, loss in components for name, term in loss.terms.items()}
    options = tuple(option for _, loss in components for option in loss.term_options)
    return Loss(
        terms,
        lambda sums: sum(weight * loss.value(sums) for weight, loss in components),
        term_options=options,
    )


def _cell() -> Column:
    return F.struct("class_id", "score", "log_p", "target")


def _changed_options(**changed_flags: bool) -> tuple[str, ...]:
    return tuple(option for option, is_changed in changed_flags.items() if is_changed)


def _resolve_losses(losses: Sequence[str] | Mapping[str, Loss]) -> Mapping[str, Loss]:
    return (
        losses
        if isinstance(losses, Mapping)
        else {name: get_loss(name) for name in losses}
    )
