"""Label parsing and encoding for photo paths: ``.../<subject>_<gender>_<site>_<age>/<file name>``."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfold.functions.arrays import one_hot

# File name keywords and their mask classes. Order matters: the first match is used.
MASK_LABELS = {"incorrect": 1, "normal": 2, "mask": 0}
# Age bands with inclusive bounds.
AGE_BANDS = ((0, 29), (30, 59), (60, 200))
# The ten classes of the fine-grained age classifier, and the class indices where the second and third bands start.
FINE_AGE_RANGES = (
    (0, 20),
    (21, 24),
    *((start, start + 4) for start in range(25, 60, 5)),
    (60, 200),
)
FINE_AGE_EDGES = (3, 9)

N_MASKS = len(MASK_LABELS)
N_GENDERS = 2
N_PHOTO_CLASSES = N_MASKS * N_GENDERS * len(AGE_BANDS)


def file_name(path: Column) -> Column:
    """Return the last component of a path."""
    return F.substring_index(path, "/", -1)


def is_evaluation_path(path: Column) -> Column:
    """Check whether a path is under ``eval/``, which holds the photos to run predictions on."""
    return path.startswith("eval/")


def path_labels(path: Column) -> Column:
    """Parse a path into a struct of ``subject``, ``mask``, ``gender`` and ``age``. Missing labels are null."""
    parts = F.split(F.try_element_at(F.split(path, "/"), F.lit(-2)), "_")
    tokens = F.when(F.size(parts) == 4, parts)
    mask = F.coalesce(
        *[
            F.when(file_name(path).contains(keyword), label)
            for keyword, label in MASK_LABELS.items()
        ]
    )
    return F.struct(
        tokens[0].alias("subject"),
        mask.alias("mask"),
        (~tokens[1].contains("fe")).cast("int").alias("gender"),
        F.when(tokens[3].rlike(r"\A[0-9]+\z"), tokens[3].try_cast("int")).alias("age"),
    )


def range_label(value: Column, ranges: Sequence[tuple[int, int]] = AGE_BANDS) -> Column:
    """Return the index of the first inclusive range containing the value, or null if none does."""
    return F.coalesce(
        *[
            F.when(value.between(low, high), index)
            for index, (low, high) in enumerate(ranges)
        ]
    )


def composite_label(
    mask: Column, gender: Column, age_band: Column, n_bands: int = len(AGE_BANDS)
) -> Column:
    """Encode the mask, gender and age band labels as a single class id."""
    return (mask * N_GENDERS + gender) * n_bands + age_band


def multi_hot_label(
    mask: Column, gender: Column, age_band: Column, n_bands: int = len(AGE_BANDS)
) -> Column:
    """Concatenate the gender label, the one-hot mask class and the one-hot age band."""
    return F.concat(
        F.array(gender), one_hot(mask, N_MASKS), one_hot_age_label(age_band, n_bands)
    )


def one_hot_age_label(age_band: Column, n_bands: int = len(AGE_BANDS)) -> Column:
    """One-hot encode the age band as the target for an age-only model. Matches the last part of ``multi_hot_label``."""
    return one_hot(age_band, n_bands)
