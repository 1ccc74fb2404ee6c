"""Distributed matrix factorization of weighted item pairs, with each item's vector and bias kept in a DataFrame.

A pair's score is the dot product of its two vectors plus both biases. With all other items fixed, an item's optimal
vector and bias follow from its normal equations, which are sums over its pairs. Each pass solves them for all items in
parallel and applies half of each update, since the item's neighbors are updated too. The step size is halved whenever
a step fails to reduce the loss.

The pairs are partitioned once into tiles of bounded size. In each pass, a vector is shuffled once per tile that needs
it rather than once per pair. High-degree items are split across several tiles, and their partial equations are then
summed. Only the loss is collected to the driver.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.batches import from_matrix, to_matrix
from tallyfold.operators.core.groups import (
    repartition_for_compute,
    max_group_rows,
    shuffle_partitions,
)
from tallyfold.operators.core.joins import lookup
from tallyfold.operators.learning.splits import DEFAULT_SEED, uniform
from tallyfold.operators.learning.trees import probability_of
from tallyfold.workspace import materialize, release_scratch_tables

logger = logging.getLogger(__name__)

PAIRS_PER_TILE, TILES_PER_TASK = 100_000, 3
FULL_STEP = 0.5
# Biases are regularized just enough to keep the equations nonsingular.
BIAS_RIDGE_SHARE = 1e-3

# Maps pair scores and targets to the losses and their first and second derivatives with respect to the score.
PairLoss = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def squared_error(
    scores: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the least-squares ``PairLoss``."""
    return (scores - targets) ** 2, 2 * (scores - targets), np.full(len(scores), 2.0)


def logistic_deviance(
    scores: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the ``PairLoss`` of logits against targets in [0, 1]: cross-entropy minus the target entropy."""
    probabilities = probability_of(scores)
    entropy = -sum(p * np.log(np.where(p > 0, p, 1)) for p in (targets, 1 - targets))
    return (
        np.logaddexp(0, scores) - targets * scores - entropy,
        probabilities - targets,
        probabilities * (1 - probabilities),
    )


@dataclass(frozen=True)
class Factorization:
    """Embedding dimension and training hyperparameters.

    An item's L2 penalty is ``ridge`` times its squared norm times the total weight of its pairs. Training converges
    when a full step reduces the objective (loss plus penalty) by less than the relative ``tolerance``. A warning is
    logged if ``max_passes`` is reached first.
    """

    dim: int
    pair_loss: PairLoss
    ridge: float
    tolerance: float = 0.02
    max_passes: int = 48
    seed: int = DEFAULT_SEED


def factorize(pairs: DataFrame, config: Factorization) -> DataFrame:
    """Fit item vectors and biases to pairs of distinct items, ``id`` and ``other``.

    Each pair must appear once, with a positive ``weight`` and a ``target``. Returns each item's ``id``, ``n_partners``,
    ``bias`` and ``vector``, and the weighted ``loss`` of its pairs under the fitted model.
    """
    tiles = PairTiles(pairs, config)
    model_df, step_size = tiles.solve(tiles.start()), FULL_STEP
    objective = _objective(model_df)
    for iteration in range(1, config.max_passes + 1):
        updated_factors = F.zip_with(
            "factors",
            "solved",
            lambda current, solved: current + step_size * (solved - current),
        )
        candidate_df = tiles.solve(
            model_df.select("id", updated_factors.alias("factors"))
        )
        improvement = objective - _objective(candidate_df)
        if not improvement >= 0:
            release_scratch_tables(candidate_df)
            step_size /= 2
            continue
        release_scratch_tables(model_df)
        model_df = candidate_df
        objective = objective - improvement
        logger.info(
            "After %d passes, loss and penalty come to %.6g.", iteration, objective
        )
        if improvement <= config.tolerance * objective * step_size / FULL_STEP:
            break
        step_size = min(2 * step_size, FULL_STEP)
    else:
        logger.warning(
            "The vectors had not settled at the ceiling of %d passes.",
            config.max_passes,
        )
    release_scratch_tables(tiles.packed, tiles.routes)
    bias = F.element_at("factors", -1).alias("bias")
    vector = F.slice("factors", 1, config.dim).alias("vector")
    return model_df.select("id", "n_partners", bias, vector, "loss")


class PairTiles:
    """Materialized tiles of item pairs, with a routing table (``routes``) of the tiles that need each item's factors.

    An item's ``factors`` are its vector followed by its bias.
    """

    def __init__(self, pairs: DataFrame, config: Factorization):
        spark, self.settings = pairs.sparkSession, config
        self.id_type = pairs.schema["id"].dataType.simpleString()
        symmetrize_expr = "stack(2, id, other, other, id) AS (id, other)"
        directed_df = materialize(
            pairs.selectExpr(symmetrize_expr, "double(weight)", "double(target)")
        )
        n_parts = F.ceil(F.count("*") / max_group_rows(spark)).alias("n_parts")
        skewed_items_df = materialize(
            directed_df.groupBy("id").agg(n_parts).filter("n_parts > 1")
        )
        self.has_wide_items = not skewed_items_df.isEmpty()
        enriched_df = lookup(directed_df, skewed_items_df, ["id"], "left")

        n_tiles = max(
            math.ceil(directed_df.count() / PAIRS_PER_TILE),
            TILES_PER_TASK * shuffle_partitions(spark),
        )
        tile_id = F.pmod(
            F.xxhash64("id", F.pmod(F.xxhash64("other"), "n_parts")), n_tiles
        )
        tiled_df = repartition_for_compute(
            enriched_df.fillna(1, ["n_parts"]).withColumn("tile", tile_id), "tile"
        )
        element_types = {
            "ids": self.id_type,
            "owners": "int",
            "ends": "long",
            "whole": "boolean",
            "partners": "int",
        }
        element_types |= {"weights": "double", "targets": "double"}
        schema = ", ".join(
            [
                "tile long",
                *(f"{name} array<{dtype}>" for name, dtype in element_types.items()),
            ]
        )
        self.packed = materialize(
            tiled_df.groupBy("tile").applyInArrow(_pack_tile, schema)
        )
        tile_items_df = self.packed.select("tile", F.explode("ids").alias("id"))
        self.routes = materialize(
            tile_items_df.groupBy("id").agg(F.collect_list("tile").alias("tiles"))
        )
        release_scratch_tables(directed_df, skewed_items_df)

    def start(self) -> DataFrame:
        """Initialize zero biases and random vectors of roughly unit norm, determined only by item id and seed."""
        dim, seed = self.settings.dim, self.settings.seed
        random_values = F.transform(
            F.sequence(F.lit(1), F.lit(dim)),
            lambda axis: 2 * uniform(seed, "id", axis) - 1,
        )
        vector = F.transform(random_values, lambda x: x * math.sqrt(3 / dim))
        return self.routes.select("id", F.array_append(vector, 0.0).alias("factors"))

    def solve(self, model_df: DataFrame) -> DataFrame:
        """Run one pass, materializing each item's current ``loss`` and ``penalty`` and its ``solved`` factors."""
        config = self.settings
        array_type = "array<double>"
        schema = f"id {self.id_type}, n_partners long, loss double, penalty double, factors {array_type}, solved {array_type}"
        routed_df = model_df.join(self.routes, "id").select(
            F.explode("tiles").alias("tile"), "id", "factors"
        )
        cogrouped = (
            repartition_for_compute(self.packed, "tile")
            .groupBy("tile")
            .cogroup(repartition_for_compute(routed_df, "tile").groupBy("tile"))
        )
        results_df = cogrouped.applyInArrow(
            lambda tile, item_factors: _solve_tile(tile, item_factors, config),
            f"{schema}, equations binary",
        )
        results_df = materialize(results_df)
        if not self.has_wide_items:
            return results_df
        merged_df = (
            results_df.filter("equations IS NOT NULL")
            .groupBy("id")
            .applyInArrow(_solve_partial_equations, schema)
        )
        solved_df = materialize(
            results_df.filter("equations IS NULL").drop("equations").union(merged_df)
        )
        release_scratch_tables(results_df)
        return solved_df


def _objective(model_df: DataFrame) -> float:
    return model_df.agg(F.sum(F.col("loss") / 2 + F.col("penalty"))).first()[0] or 0.0


def _pack_tile(pairs: pa.Table) -> pa.Table:
    """Pack a tile into one row. ``owners`` and ``partners`` index into ``ids``; ``ends`` are per-owner end offsets."""
    pairs = pairs.sort_by([("id", "ascending"), ("other", "ascending")])
    ids = pa.chunked_array(pairs["id"].chunks + pairs["other"].chunks).unique()
    owners, starts, counts = np.unique(
        pc.index_in(pairs["id"], ids), return_index=True, return_counts=True
    )
    arrays = {
        "ids": ids,
        "owners": pa.array(owners),
        "ends": pa.array(starts + counts),
        "whole": pa.array(pairs["n_parts"].to_numpy()[starts] == 1),
        "partners": pc.index_in(pairs["other"], ids).combine_chunks(),
        "weights": pairs["weight"].combine_chunks(),
        "targets": pairs["target"].combine_chunks(),
    }
    packed_columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    return pa.table({"tile": pairs["tile"][:1], **packed_columns})


def _solve_tile(
    tile: pa.Table, item_factors: pa.Table, config: Factorization
) -> pa.Table:
    """Return one row per owner item. Items split across tiles are left unsolved, with their partial ``equations``."""
    ids, *arrays = (column[0].values for column in tile.columns[1:])
    owners, ends, is_complete, partners, weights, targets = (
        values.to_numpy(zero_copy_only=False) for values in arrays
    )
    factors = to_matrix(item_factors["factors"])[
        pc.index_in(ids, item_factors["id"]).to_numpy()
    ]
    ridge = config.ridge * np.append(np.ones(config.dim), BIAS_RIDGE_SHARE)
    losses = []
    penalties = []
    solved = factors[owners]
    partial_equations = [None] * len(owners)
    for i, pair_slice in enumerate(map(slice, [0, *ends], ends)):
        current = factors[owners[i]]
        inputs = factors[partners[pair_slice]]
        weight = weights[pair_slice]
        biases, inputs[:, -1] = inputs[:, -1].copy(), 1
        loss, gradient, hessian = config.pair_loss(
            inputs @ current + biases, targets[pair_slice]
        )
        item_ridge = ridge * weight.sum()
        scaled = inputs * np.sqrt(weight * hessian)[:, None]
        equations = np.vstack(
            [
                scaled.T @ scaled + np.diag(2 * item_ridge),
                (weight * gradient) @ inputs + 2 * item_ridge * current,
            ]
        )
        losses.append(weight @ loss)
        penalties.append(item_ridge @ current**2)
        if is_complete[i]:
            solved[i] -= _newton_step(equations)
        else:
            partial_equations[i] = equations.tobytes()
    sums = {
        "n_partners": np.diff(ends, prepend=0),
        "loss": losses,
        "penalty": penalties,
    }
    vectors = {"factors": from_matrix(factors[owners]), "solved": from_matrix(solved)}
    return pa.table(
        {
            "id": ids.take(owners),
            **sums,
            **vectors,
            "equations": pa.array(partial_equations, pa.binary()),
        }
    )


def _solve_partial_equations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum one item's partial results across tiles and yield its solved row."""
    sums, equations = dict.fromkeys(["n_partners", "loss", "penalty"], 0), 0
    for batch in batches:
        sums = {
            name: total + batch[name].to_numpy().sum(keepdims=True)
            for name, total in sums.items()
        }
        equations = equations + sum(
            np.frombuffer(part.as_buffer()) for part in batch["equations"]
        )
    current = to_matrix(batch["factors"][:1])
    solved = from_matrix(current - _newton_step(equations.reshape(-1, current.size)))
    yield pa.record_batch(
        {
            "id": batch["id"][:1],
            **sums,
            "factors": from_matrix(current),
            "solved": solved,
        }
    )


def _newton_step(equations: np.ndarray) -> np.ndarray:
    """Solve for the Newton step, given the Hessian with the gradient appended as the last row."""
    return np.linalg.solve(equations[:-1], equations[-1])
