"""Mask prediction, ensembling and validation for the stored outputs of multi-head segmentation networks.

Each output row holds the ``logits`` of one network (``fold``) for one image, flattened in (head, class, y, x) order,
and a ``presence`` probability per class. These tensors dominate the data size, so they are reduced map-side to masks,
means or per-class sums. Deduplication, joins and aggregations then run on the reduced rows.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.arrays import array_sum, is_valid_vector
from tallyfold.functions.batches import from_vectors, to_vectors
from tallyfold.functions.numbers import TOLERANCE, snap_to_zero
from tallyfold.operators.evaluation.losses import (
    evaluate_partial_sums,
    soft_cross_entropy,
)
from tallyfold.operators.evaluation.metrics import confusion_matrix
from tallyfold.operators.vision.masks import N_CLASSES

N_HEADS = 5
ALL_HEADS = tuple(range(N_HEADS))
# The coarsest head is usually excluded from a single network's prediction.
FINE_HEADS = ALL_HEADS[:-1]
CLASS_COLUMNS = tuple(f"c{index}" for index in range(N_CLASSES))

OUTPUT_KEY = ["file_name", "fold"]
IMAGE_KEY = ["file_name", "height", "width"]
# The per-class partial sums that ``tallyfold.operators.evaluation.losses`` needs, assuming default loss parameters.
LOSS_TERMS = ("n", "n_true", "mass", "overlap", "true_nll", "all_nll", "sigmoid_focal")
LOG_FLOOR = -100.0


def is_usable_output() -> Column:
    """Check that an output row has positive dimensions, finite arrays of the right length, and presence in [0, 1]."""
    height = F.col("height")
    width = F.col("width")
    presence = F.col("presence")
    n_logits = height.cast("double") * width * (N_HEADS * N_CLASSES)
    has_valid_arrays = is_valid_vector(presence, N_CLASSES) & is_valid_vector(
        F.col("logits"), n_logits
    )
    return (
        (height > 0)
        & (width > 0)
        & has_valid_arrays
        & (F.array_min(presence) >= 0)
        & (F.array_max(presence) <= 1)
    )


def left_out_outputs(outputs: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Return the outputs that cannot be validated against ``ground_truth``, with a rejection ``reason``."""
    true_sizes = ground_truth.select(
        "file_name", F.struct("height", "width").alias("true_size")
    )
    checked = outputs.select(
        *OUTPUT_KEY, "height", "width", is_usable_output().alias("usable")
    ).distinct()
    reason = (
        F.when(~F.col("usable"), "broken lists")
        .when(F.col("true_size").isNull(), "no annotations")
        .when(F.col("true_size") != F.struct("height", "width"), "size mismatch")
    )
    return (
        checked.join(true_sizes, "file_name", "left")
        .select(*OUTPUT_KEY, reason.alias("reason"))
        .dropna()
    )


def compute_gated_scores(
    logits: pa.Array, presence: pa.Array, widths: pa.Array
) -> Iterator[np.ndarray]:
    """Yield each output row's logits multiplied by the class presence probability, with shape (head, class, y, x)."""
    for row_logits, gates, width in zip(
        to_vectors(logits), to_vectors(presence), widths.to_pylist()
    ):
        yield row_logits.reshape(N_HEADS, N_CLASSES, -1, width) * gates.astype(
            np.float64
        )[:, None, None]


def predict_masks(
    outputs: DataFrame, head_sets: Sequence[Sequence[int]], stride: int = 1
) -> DataFrame:
    """Predict one ``mask`` per valid output and ``head_set`` index, as the argmax of those heads' summed scores.

    Ties within the tolerance go to the lowest class. Rows and columns are downsampled by ``stride``.
    """
    membership = np.array(
        [[head in heads for head in ALL_HEADS] for heads in head_sets], np.float64
    )

    @F.arrow_udf("array<tinyint>")
    def predict(logits: pa.Array, presence: pa.Array, widths: pa.Array) -> pa.Array:
        masks = []
        for scores in compute_gated_scores(logits, presence, widths):
            downsampled = scores[..., ::stride, ::stride].reshape(N_HEADS, -1)
            summed = (membership @ downsampled).reshape(len(membership), N_CLASSES, -1)
            masks.append(_argmax_classes(summed).ravel())
        return from_vectors(masks)

    reduced = _reduce_distinct_outputs(outputs, predict("logits", "presence", "width"))
    reduced = reduced.withColumns(
        {
            "height": _downsampled_size("height", stride),
            "width": _downsampled_size("width", stride),
        }
    )
    head_set = F.col("head_set")
    n_pixels = F.col("height") * F.col("width")
    return (
        reduced.withColumn(
            "head_set", F.explode(F.sequence(F.lit(0), F.lit(len(head_sets) - 1)))
        )
        .withColumn("mask", F.slice("reduced", head_set * n_pixels + 1, n_pixels))
        .drop("reduced")
    )


def average_head_scores(
    outputs: DataFrame, n_heads: int | Mapping[int, int] = N_HEADS, stride: int = 1
) -> DataFrame:
    """Average the scores of each valid output's first ``n_heads`` heads into ``reduced``, in (y, x, class) order.

    ``n_heads`` is a count or a mapping from fold to count; unmapped folds use all heads. Rows and columns are
    downsampled by ``stride``. Outputs are not deduplicated.
    """
    heads_by_fold, default_heads = (
        (n_heads, N_HEADS) if isinstance(n_heads, Mapping) else ({}, n_heads)
    )
    if any(
        count not in range(1, N_HEADS + 1)
        for count in (default_heads, *heads_by_fold.values())
    ):
        raise ValueError(f"A network has 1 to {N_HEADS} heads to average.")
    overrides = [
        F.when(F.col("fold") == int(fold), count)
        for fold, count in heads_by_fold.items()
    ]
    head_count = F.coalesce(*overrides, F.lit(default_heads))
    n_pixels = F.col("height") * F.col("width")
    n_cols = _downsampled_size("width", stride)
    head_range = range(max(default_heads, *heads_by_fold.values(), 1))

    def compute_class_means(offset: Column) -> Column:
        def average_heads(gate: Column, class_id: Column) -> Column:
            logits = [
                F.col("logits")[(head * N_CLASSES + class_id) * n_pixels + offset]
                for head in head_range
            ]
            scores = [logit.cast("double") * gate for logit in logits]
            return (
                sum(
                    F.when(head_count > head, score).otherwise(0.0)
                    for head, score in enumerate(scores)
                )
                / head_count
            )

        return F.transform("presence", average_heads)

    # An Arrow batch of full tensors would exhaust Python worker memory; native expressions process one row at a time.
    pixels = F.sequence(F.lit(0), _downsampled_size("height", stride) * n_cols - 1)
    offsets = F.transform(
        pixels,
        lambda i: ((i / n_cols).cast("int") * F.col("width") + i % n_cols) * stride,
    )
    return _reduce_usable_outputs(
        outputs, F.flatten(F.transform(offsets, compute_class_means))
    )


def pixel_scores(
    outputs: DataFrame, n_heads: int | Mapping[int, int] = N_HEADS, stride: int = 1
) -> DataFrame:
    """Explode ``average_head_scores`` to one row per distinct output and pixel (``y``, ``x``), one column per class."""
    reduced = average_head_scores(outputs, n_heads, stride).dropDuplicates(OUTPUT_KEY)
    pixel = F.col("pixel")
    n_cols = _downsampled_size("width", stride)
    pixels = reduced.withColumn(
        "pixel",
        F.explode(
            F.sequence(F.lit(0), _downsampled_size("height", stride) * n_cols - 1)
        ),
    )
    return pixels.select(
        "fold",
        *IMAGE_KEY,
        (F.floor(pixel / n_cols) * stride).cast("int").alias("y"),
        (pixel % n_cols * stride).alias("x"),
        *[
            F.expr(f"reduced[pixel * {N_CLASSES} + {index}] AS {name}")
            for index, name in enumerate(CLASS_COLUMNS)
        ],
    )


def predict_ensemble_masks(
    outputs: DataFrame, n_heads: int | Mapping[int, int] = N_HEADS, stride: int = 1
) -> DataFrame:
    """Predict one ``mask`` per image, as the argmax of ``average_head_scores`` summed over its ``n_folds`` folds.

    Images with inconsistent dimensions across folds are dropped. A single shuffle collects the few arrays of each
    image, and duplicates are removed map-side before it.
    """

    @F.arrow_udf("array<tinyint>")
    def argmax_fold_sum(folds: pa.Array) -> pa.Array:
        return from_vectors(
            [
                _argmax_classes(sum(to_vectors(image.values)).reshape(-1, N_CLASSES))
                for image in folds
            ]
        )

    fold_scores = F.sort_array(
        F.collect_set(F.struct("fold", "height", "width", "reduced"))
    ).alias("folds")
    images = (
        average_head_scores(outputs, n_heads, stride)
        .groupBy("file_name")
        .agg(fold_scores)
    )
    has_consistent_size = (
        F.size(F.array_distinct(F.arrays_zip("folds.height", "folds.width"))) == 1
    )
    return images.filter(has_consistent_size).select(
        "file_name",
        F.size("folds").alias("n_folds"),
        argmax_fold_sum("folds.reduced").alias("mask"),
    )


def compute_pixel_confusion(
    outputs: DataFrame,
    ground_truth: DataFrame,
    head_sets: Sequence[Sequence[int]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the confusion matrix of ``predict_masks`` against ground-truth masks of the same size."""
    pairs = predict_masks(outputs, head_sets).withColumnRenamed("mask", "prediction")
    pairs = pairs.join(
        ground_truth.select(*IMAGE_KEY, F.col("mask").alias("label")), IMAGE_KEY
    )
    pixels = pairs.select(
        *by, "prediction", F.posexplode("label").alias("place", "label")
    )
    return confusion_matrix(
        pixels.withColumn("prediction", F.col("prediction")[F.col("place")]),
        N_CLASSES,
        by,
    )


def compute_class_sums(outputs: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Sum the ``LOSS_TERMS`` over pixels into a ``sums`` struct per validated output, ``head`` and ``class_id``.

    Each row also includes the output's ``presence_loss``.
    """

    @F.arrow_udf("array<double>")
    def sum_loss_terms(
        logits: pa.Array, presence: pa.Array, widths: pa.Array, masks: pa.Array
    ) -> pa.Array:
        output_terms = map(
            loss_terms,
            compute_gated_scores(logits, presence, widths),
            to_vectors(masks),
        )
        return from_vectors(
            [
                np.ravel([values.sum(axis=-1) for values in terms.values()])
                for terms in output_terms
            ]
        )

    labelled = outputs.join(ground_truth, IMAGE_KEY)
    reduced = _reduce_distinct_outputs(
        labelled,
        sum_loss_terms("logits", "presence", "width", "mask"),
        _presence_loss(),
    )
    exploded = reduced.withColumn(
        "head", F.explode(F.sequence(F.lit(0), F.lit(N_HEADS - 1)))
    )
    exploded = exploded.withColumn(
        "class_id", F.explode(F.sequence(F.lit(0), F.lit(N_CLASSES - 1)))
    )
    term_exprs = [
        f"reduced[({index * N_HEADS} + head) * {N_CLASSES} + class_id] AS {name}"
        for index, name in enumerate(LOSS_TERMS)
    ]
    return exploded.select(
        *OUTPUT_KEY,
        "head",
        "class_id",
        "presence_loss",
        F.struct(*map(F.expr, term_exprs)).alias("sums"),
    )


def compute_pixel_losses(
    outputs: DataFrame, ground_truth: DataFrame, smoothing: float = 0.1
) -> DataFrame:
    """Return ``true_class`` and unreduced ``focal_loss`` and ``smoothed_loss`` per validated output, head and pixel."""

    @F.arrow_udf("array<double>")
    def compute_loss_maps(
        logits: pa.Array, presence: pa.Array, widths: pa.Array, masks: pa.Array
    ) -> pa.Array:
        loss_maps = []
        for terms in map(
            loss_terms,
            compute_gated_scores(logits, presence, widths),
            to_vectors(masks),
        ):
            smoothed = (1 - smoothing) * terms["true_nll"].sum(
                axis=1
            ) + smoothing * terms["all_nll"].mean(axis=1)
            loss_maps.append(
                np.stack([terms["sigmoid_focal"].sum(axis=1), smoothed]).T.ravel()
            )
        return from_vectors(loss_maps)

    reduced = _reduce_distinct_outputs(
        outputs.join(ground_truth, IMAGE_KEY),
        compute_loss_maps("logits", "presence", "width", "mask"),
        "mask",
    )
    pixels = reduced.select("*", F.posexplode("mask").alias("pixel", "true_class"))
    pixel_heads = pixels.withColumn("head", F.explode(F.lit(list(ALL_HEADS))))
    return pixel_heads.select(
        "fold",
        "file_name",
        "head",
        *map(
            F.expr,
            [
                "int(pixel div width) AS y",
                "pixel % width AS x",
                "int(true_class) AS true_class",
            ],
        ),
        *[
            snap_to_zero(
                F.expr(f"reduced[(pixel * {N_HEADS} + head) * 2 + {index}]")
            ).alias(name)
            for index, name in enumerate(("focal_loss", "smoothed_loss"))
        ],
    )


def loss_terms(scores: np.ndarray, mask: np.ndarray) -> dict[str, np.ndarray]:
    """Compute the ``LOSS_TERMS`` for one output, each with shape (head, class, pixel)."""
    scores = scores.reshape(N_HEADS, N_CLASSES, -1)
    one_hot = mask == np.arange(N_CLASSES)[:, None]
    shifted = scores - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(shifted)
    sum_exp = exp_scores.sum(axis=1, keepdims=True)
    probability = exp_scores / sum_exp
    nll = np.log(sum_exp) - shifted
    bce = np.maximum(np.where(one_hot, -scores, scores), 0) + np.log1p(
        np.exp(-np.abs(scores))
    )
    terms = (
        1,
        one_hot,
        probability,
        probability * one_hot,
        nll * one_hot,
        nll,
        np.expm1(-bce) ** 2 * bce,
    )
    return dict(zip(LOSS_TERMS, np.broadcast_arrays(*terms)))


def compute_multi_head_loss(class_sums: DataFrame, smoothing: float = 0.1) -> DataFrame:
    """Compute each head's smoothed cross-entropy, the presence loss and their ``total_loss`` per fold.

    ``class_sums`` is the output of ``compute_class_sums``.
    """
    head_losses = evaluate_partial_sums(
        class_sums, {"loss": soft_cross_entropy(smoothing)}, ["fold", "head"]
    )
    head_aggs = {
        f"head{head}": F.max(F.when(F.col("head") == head, F.col("loss")))
        for head in ALL_HEADS
    }
    pixel_losses = head_losses.groupBy("fold").agg(
        F.max("n").alias("n_pixels"),
        *[loss.alias(name) for name, loss in head_aggs.items()],
    )
    image_stats = class_sums.filter("head = 0 AND class_id = 0").groupBy("fold")
    image_stats = image_stats.agg(
        F.count("*").alias("n_images"), F.avg("presence_loss").alias("presence_loss")
    )
    loss_cols = [*head_aggs, "presence_loss"]
    return image_stats.join(pixel_losses, "fold").select(
        "fold",
        "n_images",
        "n_pixels",
        *loss_cols,
        sum(map(F.col, loss_cols)).alias("total_loss"),
    )


def _presence_loss() -> Column:
    """Return the mean binary cross-entropy of an output's presence values, with logs clamped to keep it finite."""

    def binary_cross_entropy(predicted: Column, actual: Column) -> Column:
        likelihood = F.when(actual == 1, predicted.cast("double")).otherwise(
            1 - predicted.cast("double")
        )
        return -F.greatest(F.log(likelihood), F.lit(LOG_FLOOR))

    return (
        array_sum(F.zip_with("presence", "true_presence", binary_cross_entropy))
        / N_CLASSES
    ).alias("presence_loss")


def _reduce_distinct_outputs(
    outputs: DataFrame, reduction: Column, *extra_cols: Column
) -> DataFrame:
    """Replace each valid output's tensors with the ``reduced`` array and deduplicate on ``OUTPUT_KEY``."""
    return _reduce_usable_outputs(outputs, reduction, *extra_cols).dropDuplicates(
        OUTPUT_KEY
    )


def _reduce_usable_outputs(
    outputs: DataFrame, reduction: Column, *extra_cols: Column
) -> DataFrame:
    return outputs.filter(is_usable_output()).select(
        "fold", *IMAGE_KEY, reduction.alias("reduced"), *extra_cols
    )


def _argmax_classes(scores: np.ndarray) -> np.ndarray:
    """Return the argmax along axis 1. Ties within the tolerance go to the lowest class."""
    return (
        (scores.max(axis=1, keepdims=True) - scores <= TOLERANCE)
        .argmax(axis=1)
        .astype(np.int8)
    )


def _downsampled_size(size_col: str, stride: int) -> Column:
    return F.ceil(F.col(size_col) / stride).cast("int")
