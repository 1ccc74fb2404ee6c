"""Product embeddings learned from baskets, with clustering and PCA projection.

An embedding DataFrame has the columns ``id`` and ``vector``.
"""

from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.core.joins import lookup
from tallyfold.operators.core.running import add_running_aggregates, total
from tallyfold.operators.learning.factorization import (
    Factorization,
    factorize,
    logistic_deviance,
    squared_error,
)
from tallyfold.operators.learning.fitting import fit_until_settled, training_table
from tallyfold.operators.learning.splits import DEFAULT_SEED
from tallyfold.operators.purchases.baskets import weighted_co_occurrence
from tallyfold.operators.purchases.sales import product_sales
from tallyfold.workspace import materialize, release_scratch_tables

CONTEXT_WINDOW = 541
MIN_PRODUCT_LINES = 5
# Frequency smoothing exponent, used for both negative sampling and pair weighting.
NOISE_EXPONENT = 0.75
# Pairs at or above this co-occurrence weight get full weight in the loss.
PAIR_WEIGHT_CUTOFF = 100
# Average number of slots per product in the negative sampling table.
NOISE_SLOTS_PER_PRODUCT = 64
# A fit has converged when doubling the iterations explains less than this additional fraction of the variance.
CONVERGENCE_TOLERANCE = 0.01


def item2vec(
    log_df: DataFrame,
    dim: int = 100,
    window: int = CONTEXT_WINDOW,
    min_lines: int = MIN_PRODUCT_LINES,
    negatives: float = 5,
    max_passes: int = 48,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train skip-gram embeddings for base products with at least ``min_lines`` lines, treating baskets as sentences.

    Uses negative sampling as in Mikolov et al. (2013), with ``negatives`` noise products per context line. Identical
    examples are aggregated into weighted pairs before fitting, and word and context embeddings are tied. A product
    that never has another eligible product in its context gets the zero vector.
    """
    products_df = materialize(
        product_sales(log_df)
        .filter(F.col("n_lines") >= min_lines)
        .selectExpr("product id", "n_lines")
    )
    contexts_df = weighted_co_occurrence(log_df, window).selectExpr(
        "product_a AS id", "product_b AS other", "n_pairs"
    )
    for join_key in ("id", "other"):
        contexts_df = lookup(
            contexts_df,
            products_df.selectExpr(f"id AS {join_key}"),
            [join_key],
            "left_semi",
        )
    contexts_df = materialize(contexts_df)
    examples_df = skip_gram_examples(
        contexts_df, products_df, negatives, draws=2 * dim, seed=seed
    )
    model_df = factorize(
        examples_df,
        Factorization(dim, logistic_deviance, 0.002, max_passes=max_passes, seed=seed),
    )
    release_scratch_tables(contexts_df)
    vector = F.coalesce("vector", F.array_repeat(F.lit(0.0), dim)).alias("vector")
    return products_df.join(model_df, "id", "left").select("id", vector)


def skip_gram_examples(
    contexts_df: DataFrame,
    products_df: DataFrame,
    negatives: float,
    draws: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build training pairs, where ``weight`` is the number of examples and ``target`` the fraction that are positive.

    ``contexts_df`` holds ``n_pairs`` for each pair with ``id`` < ``other``, and ``products_df`` holds ``n_lines`` per
    id; both should be materialized. Negatives follow the smoothed frequency distribution. An observed pair gets exactly
    its expected negative count. There are too many unobserved pairs to enumerate, so they are approximated by ``draws``
    samples per product, weighted to have the same expectation.
    """
    occurrences_df = contexts_df.select(
        F.explode(F.array("id", "other")).alias("id"), "n_pairs"
    )
    vocab_df = (
        occurrences_df.groupBy("id")
        .agg((negatives * F.sum("n_pairs") / 2).alias("n_noise"))
        .join(products_df, "id")
    )
    smoothed_freq = F.pow("n_lines", NOISE_EXPONENT)
    slots_per_unit = NOISE_SLOTS_PER_PRODUCT / (
        products_df.agg(F.avg(smoothed_freq)).first()[0] or 1
    )
    vocab_df = materialize(
        vocab_df.select(
            "id", "n_noise", F.ceil(smoothed_freq * slots_per_unit).alias("n_slots")
        )
    )
    total_slots = vocab_df.agg(F.sum("n_slots")).first()[0] or 1

    enriched_df = lookup(
        lookup(contexts_df, vocab_df, ["id"]),
        vocab_df.toDF("other", "other_noise", "other_slots"),
        ["other"],
    )
    expected_negatives = (
        F.expr("n_noise * other_slots + other_noise * n_slots") / total_slots
    )
    observed_df = enriched_df.select(
        "id", "other", "n_pairs", expected_negatives.alias("expected")
    )

    slot_expr = "explode(sequence(last_slot - n_slots, last_slot - 1)) AS slot"
    slots_df = add_running_aggregates(
        vocab_df, [], ["id"], last_slot=total(F.col("n_slots"))
    ).selectExpr("id AS other", slot_expr)
    draws_df = vocab_df.withColumn(
        "draw", F.explode(F.sequence(F.lit(1), F.lit(draws)))
    )
    sampled_df = draws_df.withColumn(
        "slot", F.pmod(F.xxhash64(F.lit(seed), "draw", "id"), total_slots)
    ).join(slots_df, "slot")
    negatives_df = sampled_df.filter("id != other").selectExpr(
        "least(id, other) AS id",
        "greatest(id, other) AS other",
        f"n_noise / {draws} AS drawn",
    )

    n_positive = F.coalesce(F.sum("n_pairs"), F.lit(0))
    n_negative = F.coalesce(F.sum("expected"), F.sum("drawn"))
    pair_groups = observed_df.unionByName(
        negatives_df, allowMissingColumns=True
    ).groupBy("id", "other")
    return pair_groups.agg(
        (n_positive + n_negative).alias("weight"),
        (n_positive / (n_positive + n_negative)).alias("target"),
    )


def factorize_co_occurrence(
    pairs_df: DataFrame,
    dim: int = 128,
    max_passes: int = 48,
    ridge: float = 0.015,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit vectors and biases to the log of each product pair's ``weight``, as in GloVe (Pennington et al., 2014).

    Each pair's squared error is weighted by ``min(1, weight / 100) ** 0.75`` to downweight chance co-occurrences.
    Unobserved pairs are ignored. Returns the output of ``factorize``.
    """
    loss_weight = F.pow(
        F.least(F.col("weight") / PAIR_WEIGHT_CUTOFF, F.lit(1.0)), NOISE_EXPONENT
    )
    weighted_df = pairs_df.select(
        "product_a", "product_b", loss_weight, F.log("weight")
    ).toDF("id", "other", "weight", "target")
    return factorize(
        weighted_df,
        Factorization(dim, squared_error, ridge, max_passes=max_passes, seed=seed),
    )


def cluster_items(
    vectors_df: DataFrame,
    k: int = 7,
    max_iterations: int = 80,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``cluster_id``, from 1 to ``k``, using bisecting k-means."""
    if vectors_df.isEmpty():
        return vectors_df.withColumn("cluster_id", F.lit(1))
    points_df = vectors_df.withColumn("_point", array_to_vector("vector"))
    estimator = BisectingKMeans(
        featuresCol="_point", predictionCol="cluster_id", k=k, seed=seed
    )
    train_df = training_table(points_df.select("_point"))
    sum_squares_df = (
        vectors_df.select(F.posexplode("vector"))
        .groupBy("pos")
        .agg(F.expr("var_pop(col) * count(*) AS squares"))
    )
    model = fit_until_settled(
        lambda iterations: estimator.setMaxIter(iterations).fit(train_df),
        lambda fitted: fitted.summary.trainingCost,
        5,
        max_iterations,
        CONVERGENCE_TOLERANCE * sum_squares_df.agg(F.sum("squares")).first()[0],
        "The clustering",
    )
    return (
        model.transform(points_df)
        .withColumn("cluster_id", F.col("cluster_id") + 1)
        .drop("_point")
    )


def project_items(vectors_df: DataFrame, k: int = 2) -> DataFrame:
    """Add ``pc1``, ``pc2``, ... by projecting the centered vectors onto their first ``k`` principal components."""
    names = [f"pc{i + 1}" for i in range(k)]
    if vectors_df.limit(2).count() < 2:
        return vectors_df.withColumns(dict.fromkeys(names, F.lit(0.0)))
    points_df = vectors_df.withColumn("_point", array_to_vector("vector"))
    projected_df = (
        PCA(k=k, inputCol="_point", outputCol="_projected")
        .fit(points_df)
        .transform(points_df)
    )
    coordinates = [vector_to_array("_projected")[i] for i in range(k)]
    means = projected_df.agg(*map(F.avg, coordinates)).first()
    centered = [
        (value - mean).alias(name)
        for name, value, mean in zip(names, coordinates, means)
    ]
    return projected_df.select(*vectors_df.columns, *centered)
