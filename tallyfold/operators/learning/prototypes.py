"""Class prototypes (mean embeddings) and cosine similarity scoring against them."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.batches import from_matrix, to_matrix

# Cap the total prototype size, since prototypes are serialized with every task and each row gets one score per class.
MAX_PROTOTYPE_VALUES = 4_000_000
NORM_EPSILON = 1e-6


@dataclass(frozen=True)
class Prototypes:
    """Class labels in ascending order and a matrix with one prototype row per class."""

    classes: list[int]
    vectors: np.ndarray

    def class_array(self) -> Column:
        """Return the class labels as an array literal, in the same order as the scores."""
        return F.lit(self.classes).cast("array<int>")


def class_prototypes(rows: DataFrame, label: str, vector: str, dim: int) -> Prototypes:
    """Compute the mean vector of each class.

    Raises ``ValueError`` if the prototypes exceed ``MAX_PROTOTYPE_VALUES``; in that case, use them as the gallery of a
    nearest-neighbour search instead.
    """
    means = rows.groupBy(label).agg(
        F.expr(f"array({', '.join(f'avg({vector}[{i}])' for i in range(dim))})")
    )
    max_classes = MAX_PROTOTYPE_VALUES // dim
    mean_rows = means.orderBy(label).take(max_classes + 1)
    if len(mean_rows) > max_classes:
        raise ValueError(
            f"More than {max_classes} classes; use nearest_neighbours with the prototypes as the gallery."
        )
    return Prototypes(
        [row[0] for row in mean_rows],
        np.array([row[1] for row in mean_rows]).reshape(-1, dim),
    )


def cosine_class_scores(
    vector: Column, prototypes: Prototypes, eps: float = NORM_EPSILON
) -> Column:
    """Return an array of cosine similarities between the vector and each prototype.

    ``eps`` is added to both norms, so a zero vector scores 0.
    """
    normalized_prototypes = prototypes.vectors / (
        np.linalg.norm(prototypes.vectors, axis=1, keepdims=True) + eps
    )

    @F.arrow_udf("array<double>")
    def score(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors).astype(np.float64)
        return from_matrix(
            matrix
            @ normalized_prototypes.T
            / (np.linalg.norm(matrix, axis=1, keepdims=True) + eps)
            + 0.0
        )

    return score(vector)


def angular_margin_logits(
    cosines: Column, true_index: Column, scale: float = 45.0, margin: float = 0.1
) -> Column:
    """Compute ArcFace logits: scaled cosines with ``margin`` added to the true class's angle (Deng et al., 2019).

    If the resulting angle would exceed pi, a fixed penalty is applied instead to keep the logit monotonic.
    """

    def apply_margin(cosine: Column) -> Column:
        margin_cosine = F.cos(F.acos(F.least(cosine, F.lit(1.0))) + margin)
        return F.when(cosine > -math.cos(margin), margin_cosine).otherwise(
            cosine - margin * math.sin(margin)
        )

    return F.transform(
        cosines,
        lambda value, index: scale
        * F.when(index == true_index, apply_margin(value)).otherwise(value),
    )
