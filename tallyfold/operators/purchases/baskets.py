"""Order baskets and product co-occurrence.

Individual pairs are never shuffled: they are generated from bounded-length arrays and pre-aggregated in the same task.
Baskets are never truncated or dropped, regardless of size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.core.groups import repartition_for_compute, max_group_rows
from tallyfold.operators.core.ranking import top_k
from tallyfold.operators.core.running import OrderedGroups, position
from tallyfold.operators.purchases.pairs import (
    sums_by_distance,
    sum_co_occurrence_lines,
)
from tallyfold.operators.purchases.sales import merchandise_lines
from tallyfold.workspace import materialize

CO_OCCURRENCE_WINDOW = 542
# Baskets with more distinct products than this are considered wide and are not expanded into pairs.
WIDE_BASKET_ITEMS = 512
# Target number of (item, leader) pairs per salted join key in a wide basket.
PAIRS_PER_TILE = 1_000_000


def basket_sizes(log: DataFrame) -> DataFrame:
    """Return the ``basket_size`` of each order with at least one merchandise line."""
    return (
        merchandise_lines(log)
        .groupBy("order_id")
        .agg(F.count("*").alias("basket_size"))
    )


def baskets(log: DataFrame, separator: str = ",") -> DataFrame:
    """Return each order's ``basket_size`` and its ``products`` as a delimited string in line order, with duplicates.

    Lines are first sorted and concatenated within buckets of line numbers. Line numbers are unique, so bucket size is
    bounded, and the final aggregation of a large basket only concatenates the partial strings.
    """
    line_bucket = F.expr(f"line_no div {max_group_rows(log.sparkSession)}").alias(
        "stretch"
    )
    partial_baskets = (
        merchandise_lines(log)
        .groupBy("order_id", line_bucket)
        .agg(
            F.array_join(_collect_sorted("line_no", "product"), separator).alias(
                "text"
            ),
            F.count("*").alias("size"),
        )
    )
    return partial_baskets.groupBy("order_id").agg(
        F.array_join(_collect_sorted("stretch", "text"), separator).alias("products"),
        F.sum("size").alias("basket_size"),
    )


def basket_segments(log: DataFrame, length: int, overlap: int) -> DataFrame:
    """Split baskets every ``length`` lines into ``products`` arrays that overlap the next by ``overlap`` lines.

    Any two lines up to ``overlap`` apart both appear in the segment whose first ``length`` lines include the earlier.
    """
    if overlap > length:
        raise ValueError("Segments cannot overlap by more than their length.")
    lines = merchandise_lines(log).select("order_id", "line_no", "product")
    orders = OrderedGroups(lines, ["order_id"], ["line_no"])
    if not orders.heavy_rows:
        # Every basket fits in one task, so numbering its lines needs no extra shuffle.
        full_baskets = (
            repartition_for_compute(lines, "order_id")
            .groupBy("order_id")
            .agg(_collect_sorted("line_no", "product").alias("products"))
        )
        segmented = full_baskets.selectExpr(
            "*", f"explode(sequence(0L, (size(products) - 1) div {length})) AS segment"
        )
        slice_expr = f"slice(products, int(segment * {length} + 1), {length + overlap}) AS products"
        return segmented.selectExpr("order_id", "segment", slice_expr)
    numbered_lines = orders.accumulate(lines, {"place": position()}).select(
        "order_id", "place", "product"
    )
    segment_id = F.expr(f"(place - 1) div {length}")
    overlaps_previous = (segment_id > 0) & (
        F.col("place") - segment_id * length <= overlap
    )
    segment_ids = F.when(
        overlaps_previous, F.array(segment_id - 1, segment_id)
    ).otherwise(F.array(segment_id))
    segment_lines = repartition_for_compute(
        numbered_lines.select("*", F.explode(segment_ids).alias("segment")),
        "order_id",
        "segment",
    )
    return segment_lines.groupBy("order_id", "segment").agg(
        _collect_sorted("place", "product").alias("products")
    )


def basket_chunks(log: DataFrame, length: int, separator: str = ",") -> DataFrame:
    """Like ``baskets``, but split into chunks of at most ``length`` lines, ordered by a zero-based ``piece`` index."""
    segments = basket_segments(log, length, overlap=0)
    products = F.array_join("products", separator).alias("products")
    n_lines = F.size("products").alias("n_lines")
    return segments.select(
        "order_id", F.col("segment").alias("piece"), products, n_lines
    )


def weighted_co_occurrence(
    log: DataFrame, window: int = CO_OCCURRENCE_WINDOW
) -> DataFrame:
    """Build a sparse co-occurrence matrix where distinct products ``d <= window`` positions apart add ``1 / d``.

    Returns one row per unordered pair (``product_a < product_b``) with its total ``weight`` and count ``n_pairs``.
    """
    pairs = sums_by_distance(basket_segments(log, window, window), window)
    return (
        pairs.filter(F.col("first") != F.col("second"))
        .groupBy(
            F.least("first", "second").alias("product_a"),
            F.greatest("first", "second").alias("product_b"),
        )
        .agg(
            F.sum("weight").alias("weight"),
            F.sum(F.col("n_pairs").cast("long")).alias("n_pairs"),
        )
    )


def basket_items(log: DataFrame) -> DataFrame:
    """Return the line count ``n_lines`` per order and base product (``item``)."""
    lines = merchandise_lines(log)
    return lines.groupBy("order_id", F.col("product").alias("item")).agg(
        F.count("*").alias("n_lines")
    )


def co_occurrence(log: DataFrame, anchors: Sequence[str]) -> DataFrame:
    """Sum ``n_lines`` per ``item`` over the baskets containing each given ``anchor``, including the anchor itself."""
    items = basket_items(log)
    anchor_orders = items.filter(F.col("item").isin(*anchors)).select(
        "order_id", F.col("item").alias("anchor")
    )
    return (
        items.join(anchor_orders, "order_id")
        .groupBy("anchor", "item")
        .agg(F.sum("n_lines").alias("n_lines"))
    )


def top_co_purchases(
    log: DataFrame, k: int, wide_threshold: int = WIDE_BASKET_ITEMS
) -> DataFrame:
    """Return each product's top ``k`` ``co_occurrence`` counts with their ``rank``; ties go to the lower item."""
    items = materialize(basket_items(log))
    wide_orders = (
        items.groupBy("order_id")
        .count()
        .filter(F.col("count") > wide_threshold)
        .select("order_id")
    )
    if wide_orders.isEmpty():
        counts = _pair_counts(items)
    else:
        wide_orders = materialize(wide_orders)
        narrow_counts = _pair_counts(items.join(wide_orders, "order_id", "left_anti"))
        counts = _add_wide_baskets(
            narrow_counts, items.join(wide_orders, "order_id", "left_semi"), k
        )
    return top_k(counts, "n_lines", k, "item", by=["anchor"])


def _pair_counts(narrow_items: DataFrame) -> DataFrame:
    contents = F.collect_list(F.struct("item", "n_lines")).alias("contents")
    narrow_baskets = (
        repartition_for_compute(narrow_items, "order_id")
        .groupBy("order_id")
        .agg(contents)
    )
    pairs = sum_co_occurrence_lines(
        narrow_baskets.selectExpr(
            "contents.item AS products", "contents.n_lines AS n_lines"
        )
    )
    partial_counts = pairs.toDF("anchor", "item", "n_lines")
    return partial_counts.groupBy("anchor", "item").agg(
        F.sum(F.col("n_lines").cast("long")).alias("n_lines")
    )


def _add_wide_baskets(
    narrow_counts: DataFrame, wide_items: DataFrame, k: int
) -> DataFrame:
    """Return total counts for each anchor's top-``k`` candidates without expanding wide baskets into all pairs.

    Anchors in the same set of wide baskets get the same counts from them, so those are computed once per set, for a
    representative anchor (``leader``). An item that shares no narrow basket with an anchor can only be in its top
    ``k`` if it is in the leader's top ``k``. Sets are identified by a 128-bit hash to avoid collecting them.
    """
    hash_halves = [
        F.conv(F.substring(F.md5("order_id"), start, 16), 16, -10).cast("long")
        for start in (1, 17)
    ]
    basket_set_hash = F.struct(*[F.bit_xor(half) for half in hash_halves]).alias(
        "basket_set"
    )
    anchors = materialize(
        wide_items.groupBy(F.col("item").alias("anchor")).agg(basket_set_hash)
    )
    leaders = anchors.groupBy("basket_set").agg(F.min("anchor").alias("leader"))
    anchor_to_leader = anchors.join(leaders, "basket_set").select("anchor", "leader")

    leader_orders = wide_items.select("order_id", F.col("item").alias("leader")).join(
        leaders, "leader", "left_semi"
    )
    wide_counts = materialize(_leader_item_counts(wide_items, leader_orders))
    top_wide_items = top_k(wide_counts, "gain", k, "item", by=["leader"]).select(
        "leader", "item"
    )
    wide_candidates = anchor_to_leader.join(top_wide_items, "leader").select(
        "anchor", "item", F.lit(0).alias("n_lines")
    )
    candidates = (
        narrow_counts.unionByName(wide_candidates)
        .groupBy("anchor", "item")
        .agg(F.sum("n_lines").alias("n_lines"))
    )
    joined_counts = candidates.join(anchor_to_leader, "anchor", "left").join(
        wide_counts, ["leader", "item"], "left"
    )
    return joined_counts.select(
        "anchor",
        "item",
        (F.col("n_lines") + F.coalesce("gain", F.lit(0))).alias("n_lines"),
    )


def _leader_item_counts(wide_items: DataFrame, leader_orders: DataFrame) -> DataFrame:
    """Count each item's lines in each leader's baskets, salting the join with ``tile`` to bound the work per key."""
    tiles = assign_leader_tiles(wide_items, leader_orders)
    salted_items = wide_items.join(
        tiles.groupBy("order_id").agg(F.collect_set("tile").alias("tiles")), "order_id"
    )
    salted_items = salted_items.select(
        "order_id", F.explode("tiles").alias("tile"), "item", "n_lines"
    )
    pairs = repartition_for_compute(salted_items, "order_id", "tile").join(
        repartition_for_compute(tiles, "order_id", "tile"), ["order_id", "tile"]
    )
    return pairs.groupBy("leader", "item").agg(F.sum("n_lines").alias("gain"))


def assign_leader_tiles(wide_items: DataFrame, leader_orders: DataFrame) -> DataFrame:
    """Assign a ``tile`` salt to each (``order_id``, ``leader``), giving about ``PAIRS_PER_TILE`` pairs per tile."""
    items_and_leaders = wide_items.unionByName(leader_orders, allowMissingColumns=True)
    tile_counts = items_and_leaders.groupBy("order_id").agg(
        F.ceil(F.count("item") * F.count("leader") / PAIRS_PER_TILE).alias("n_tiles")
    )
    tile = F.pmod(F.xxhash64("leader"), "n_tiles").alias("tile")
    return materialize(
        leader_orders.join(tile_counts, "order_id").select("order_id", tile, "leader")
    )


def neighbour_agreement(
    neighbours: DataFrame, log: DataFrame, k: int = 10
) -> DataFrame:
    """Add ``co_purchased``: whether a ``neighbour`` is among the ``k`` other products most bought with ``product``."""
    co_purchases = top_co_purchases(log, k + 1).filter(F.col("item") != F.col("anchor"))
    top_pairs = top_k(co_purchases, "n_lines", k, "item", by=["anchor"]).select(
        F.col("anchor").alias("product"),
        F.col("item").alias("neighbour"),
        F.lit(True).alias("co_purchased"),
    )
    return neighbours.join(top_pairs, ["product", "neighbour"], "left").fillna(
        False, ["co_purchased"]
    )


def _collect_sorted(order_by: str, value: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(order_by, value)))[value]
