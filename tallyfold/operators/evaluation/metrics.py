"""Classification metrics over prediction tables. Use ``by`` to group results by model, fold or segment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.arrays import binary_cross_entropy
from tallyfold.functions.numbers import is_present, safe_divide
from tallyfold.operators.core.running import add_running_aggregates, total
from tallyfold.workspace import materialize


def roc_auc(
    df: DataFrame,
    by: Sequence[str] = (),
    label: str = "label",
    score: str = "probability",
) -> DataFrame:
    """Compute the exact ROC ``auc`` over the ``n`` rows that have both a label and a score.

    Tied pairs count as 0.5. The AUC is null unless both classes are present.
    """
    return (
        _add_cumulative_negatives(_score_counts(df, by, label, score), by)
        .groupBy(*by)
        .agg(_valid_row_count(), _auc())
    )


def binary_report(
    df: DataFrame,
    by: Sequence[str] = (),
    label: str = "label",
    score: str = "probability",
    threshold: float = 0.5,
) -> DataFrame:
    """Compute AUC, plus precision, recall and F1 with scores above ``threshold`` predicted as positive.

    Rows with a missing label or score are excluded and counted in ``n_skipped``.
    """

    def sum_if_predicted(count: Column) -> Column:
        return F.sum(F.when(F.col("score") > threshold, count).otherwise(0))

    positives = F.col("positives")
    negatives = F.col("negatives")
    return (
        _add_cumulative_negatives(_score_counts(df, by, label, score), by)
        .groupBy(*by)
        .agg(
            _valid_row_count(),
            F.sum("skipped").alias("n_skipped"),
            F.sum(positives).alias("n_positive"),
            _auc(),
            *precision_recall_f1(
                sum_if_predicted(positives),
                F.sum(positives),
                sum_if_predicted(positives + negatives),
            ),
        )
    )


def fold_auc_report(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n`` and ``fold_auc`` per ``fold``, plus ``mean_auc`` and ``pooled_auc``, from out-of-fold scores."""
    counts = _score_counts(df, [*by, "fold"], "label", "probability").filter(
        F.col("score").isNotNull()
    )
    # Treat the pooled data as an extra fold so that its AUC is computed in the same pass.
    exploded_df = counts.withColumn("pooled", F.explode(F.lit([False, True])))
    group_cols = [*by, "pooled", "fold"]
    merged_df = exploded_df.withColumn(
        "fold", F.when(~F.col("pooled"), F.col("fold"))
    ).groupBy(*group_cols, "score")
    merged_df = merged_df.agg(
        F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
    )
    auc_df = (
        _add_cumulative_negatives(merged_df, group_cols)
        .groupBy(*group_cols)
        .agg(_valid_row_count(), _auc())
    )
    is_fold = ~F.col("pooled")
    report = auc_df.groupBy(*by).agg(
        F.collect_list(
            F.when(is_fold, F.struct("fold", "n", F.col("auc").alias("fold_auc")))
        ).alias("folds"),
        F.avg(F.when(is_fold, F.col("auc"))).alias("mean_auc"),
        F.max(F.when(~is_fold, F.col("auc"))).alias("pooled_auc"),
    )
    return report.select(*by, F.inline("folds"), "mean_auc", "pooled_auc")


def _score_counts(
    df: DataFrame, by: Sequence[str], label: str, score: str
) -> DataFrame:
    """Count positives and negatives per distinct score. Invalid rows are counted under a null score."""
    is_valid = F.col(label).isNotNull() & is_present(F.col(score))
    return materialize(
        df.groupBy(*by, F.when(is_valid, F.col(score)).alias("score")).agg(
            F.count_if(is_valid & (F.col(label) == 1)).alias("positives"),
            F.count_if(is_valid & (F.col(label) != 1)).alias("negatives"),
            F.count_if(~is_valid).alias("skipped"),
        )
    )


def _add_cumulative_negatives(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    return add_running_aggregates(
        counts, by, ["score"], negatives_so_far=total(F.col("negatives"))
    )


def _valid_row_count() -> Column:
    return F.coalesce(F.sum(F.col("positives") + F.col("negatives")), F.lit(0)).alias(
        "n"
    )


def _auc() -> Column:
    u_statistic = F.sum(
        F.col("positives") * (F.col("negatives_so_far") - F.col("negatives") / 2)
    )
    return F.try_divide(
        u_statistic, F.sum("positives").cast("double") * F.sum("negatives")
    ).alias("auc")


def precision_recall_f1(
    n_correct: Column, n_true: Column, n_predicted: Column
) -> list[Column]:
    """Compute precision, recall and F1 from a class's counts. Each metric is 0 when its denominator is 0."""
    return [
        safe_divide(n_correct, n_predicted).alias("precision"),
        safe_divide(n_correct, n_true).alias("recall"),
        safe_divide(2 * n_correct, n_true + n_predicted).alias("f1"),
    ]


def confusion_matrix(
    df: DataFrame, n_classes: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the row count ``n`` per observed ``label`` and ``prediction`` pair. Unknown labels are ignored."""
    labelled_df = df.filter(F.col("label").between(0, n_classes - 1))
    return labelled_df.groupBy(*by, "label", "prediction").agg(F.count("*").alias("n"))


def dense_confusion_matrix(confusion: DataFrame, n_classes: int) -> DataFrame:
    """Sum a confusion matrix over its groups and fill in missing class pairs with zero counts."""
    cells = confusion.sparkSession.range(n_classes * n_classes, numPartitions=1)
    zeros = cells.selectExpr(
        f"int(id div {n_classes}) AS label",
        f"int(id % {n_classes}) AS prediction",
        "0 AS n",
    )
    counts = zeros.unionByName(confusion.select(*zeros.columns))
    return counts.groupBy("label", "prediction").agg(F.sum("n").alias("n"))


def class_counts(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_true``, ``n_predicted`` and ``n_correct`` for each ``class_id`` present in a confusion matrix."""
    stacked_df = confusion.selectExpr(
        *by,
        "stack(2, label, n, 0L, if(label = prediction, n, 0L), prediction, 0L, n, 0L) AS (class_id, t, p, c)",
    )
    return stacked_df.groupBy(*by, "class_id").agg(
        F.sum("t").alias("n_true"),
        F.sum("p").alias("n_predicted"),
        F.sum("c").alias("n_correct"),
    )


def multiclass_summary(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group with ``n``, ``accuracy``, ``macro_f1`` and metrics per observed class in ``classes``."""
    counts = [F.col("n_correct"), F.col("n_true"), F.col("n_predicted")]
    class_metrics = class_counts(confusion, by).select(
        "*", *precision_recall_f1(*counts)
    )
    return class_metrics.groupBy(*by).agg(
        F.sum("n_true").alias("n"),
        (F.sum("n_correct") / F.sum("n_true")).alias("accuracy"),
        F.avg("f1").alias("macro_f1"),
        F.collect_list(F.struct(*class_metrics.columns[len(by) :])).alias("classes"),
    )


def multiclass_report(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return counts, precision, recall and F1 per class, along with the group's ``accuracy`` and ``macro_f1``."""
    return multiclass_summary(confusion, by).select(
        *by, F.inline("classes"), "accuracy", "macro_f1"
    )


def multilabel_report(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall, F1 and mean loss per ``slot`` (array index) of multi-hot ``label`` and ``logits``.

    Logits above 0 are predicted as positive.
    """
    exploded_df = df.select(*by, "label", F.posexplode("logits").alias("slot", "logit"))
    target = F.col("label")[F.col("slot")]
    logit = F.col("logit").cast("double")
    is_positive, is_predicted = target == 1, logit > 0
    return exploded_df.groupBy(*by, "slot").agg(
        F.count("*").alias("n"),
        F.count_if(is_positive).alias("n_positive"),
        *precision_recall_f1(
            F.count_if(is_positive & is_predicted),
            F.count_if(is_positive),
            F.count_if(is_predicted),
        ),
        F.avg(binary_cross_entropy(logit, target)).alias("loss"),
    )


def mean_iou(confusion: DataFrame, image_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Average IoU over the classes present in each image, then over images, weighted equally regardless of size."""
    per_image = (
        class_counts(confusion, [*by, image_col])
        .groupBy(*by, image_col)
        .agg(F.avg(_iou()).alias("iou"))
    )
    return per_image.groupBy(*by).agg(
        F.count("*").alias("n_images"), F.avg("iou").alias("mean_iou")
    )


def pooled_segmentation_scores(
    confusion: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute pixel accuracy, mean class accuracy, mean IoU and frequency-weighted IoU over all pixels in a group."""
    return (
        class_counts(confusion, by)
        .groupBy(*by)
        .agg(
            F.sum("n_true").alias("n_pixels"),
            (F.sum("n_correct") / F.sum("n_true")).alias("accuracy"),
            F.avg(F.try_divide("n_correct", "n_true")).alias("mean_class_accuracy"),
            F.avg(_iou()).alias("mean_iou"),
            (F.sum(_iou() * F.col("n_true")) / F.sum("n_true")).alias("weighted_iou"),
        )
    )


def _iou() -> Column:
    return F.col("n_correct") / (
        F.col("n_true") + F.col("n_predicted") - F.col("n_correct")
    )
