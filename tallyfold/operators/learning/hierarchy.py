"""Single-linkage hierarchical clustering, stored as a dendrogram table that can be cut at any distance threshold.

The clusters at a threshold are the connected components formed by edges of at most that distance. They depend only on
a minimum spanning forest, computed with Boruvka's algorithm, which at least halves the component count each iteration.

Merging the forest's edges in distance order is inherently sequential. To parallelize it, the sorted edges are
partitioned into bands of bounded size, and each band's endpoints are mapped to the clusters formed by earlier bands:
the lower half of the bands is contracted into the upper half, then recursively within each half. All bands can then be
processed in parallel.
"""

import math
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.core.components import connected_components
from tallyfold.operators.core.groups import max_group_rows
from tallyfold.operators.core.joins import lookup
from tallyfold.operators.core.running import position, add_running_aggregates
from tallyfold.workspace import materialize, release_scratch_tables

ENDPOINT_COLUMNS = ("one", "other")


def spanning_forest(edges: DataFrame) -> DataFrame:
    """Return a minimum spanning forest (``one``, ``other``, ``distance``) of a weighted edge list.

    Each input row is an undirected edge: two node ids and a distance. Distance ties are broken by lowest node ids.
    """
    edges = edges.toDF(*ENDPOINT_COLUMNS, "distance").filter("one != other")
    edge = F.struct(
        "distance",
        F.least(*ENDPOINT_COLUMNS).alias("one"),
        F.greatest(*ENDPOINT_COLUMNS).alias("other"),
    ).alias("link")
    cross_edges = materialize(
        _shortest_links_between_groups(edges.select(*ENDPOINT_COLUMNS, edge))
    )
    forest_edges = [cross_edges.limit(0)]
    while not cross_edges.isEmpty():
        candidates = cross_edges.select(
            F.explode(F.array(*ENDPOINT_COLUMNS)).alias("group"),
            F.struct("link", *ENDPOINT_COLUMNS).alias("offer"),
        )
        shortest_edges = candidates.groupBy("group").agg(F.min("offer").alias("offer"))
        forest_edges.append(materialize(shortest_edges.select("offer.*").distinct()))
        roots = connected_components(forest_edges[-1].select(*ENDPOINT_COLUMNS))
        previous_edges = cross_edges
        for endpoint in ENDPOINT_COLUMNS:
            cross_edges = (
                lookup(cross_edges, roots.toDF(endpoint, "root"), [endpoint])
                .withColumn(endpoint, F.col("root"))
                .drop("root")
            )
        cross_edges = materialize(_shortest_links_between_groups(cross_edges))
        release_scratch_tables(previous_edges)
    return reduce(DataFrame.unionByName, forest_edges).select(
        "link.one", "link.other", "link.distance"
    )


def merge_tree(edges: DataFrame) -> DataFrame:
    """Build the dendrogram (``id, parent, height, cluster_size``) from edges given as two node ids and a distance.

    A node's ``height`` is the smallest distance at which its cluster contains a lower id. ``parent`` is that cluster's
    lowest id and ``cluster_size`` is its node count, so merges at equal distances happen together and a parent's height
    always exceeds its child's. The lowest id in each connected component has no row.
    """
    id_type = edges.schema[0].dataType.simpleString()
    bands = _contract_bands(spanning_forest(edges)).groupBy("band")
    merges = materialize(
        bands.applyInArrow(
            _merge_band_clusters,
            f"id {id_type}, parent {id_type}, height double, size long",
        )
    )

    def build_node_key(id_col: str):
        return F.struct("height", F.col(id_col).alias("id"))

    components = connected_components(
        merges.select(build_node_key("id"), build_node_key("parent"))
    )
    joined = materialize(
        merges.withColumn("node", build_node_key("id"))
        .join(components, "node")
        .select("id", "root", "size")
    )
    sizes = materialize(joined.groupBy("root").agg(F.max("size").alias("cluster_size")))
    return lookup(joined, sizes, ["root"]).select(
        "id", F.col("root.id").alias("parent"), "root.height", "cluster_size"
    )


def cut_tree(tree: DataFrame, threshold: float) -> DataFrame:
    """Cut a materialized dendrogram at a distance threshold and return each ``id`` with its ``cluster_id``.

    Clusters are numbered from 1 in order of their lowest id. ``tree`` must contain a row for every node, with a null
    ``height`` for nodes that ``merge_tree`` omits.
    """
    roots = connected_components(
        tree.filter(F.col("height") <= threshold).select("id", "parent")
    ).toDF("id", "root")
    members = materialize(
        tree.join(roots, "id", "left").select(
            "id", F.coalesce("root", "id").alias("root")
        )
    )
    cluster_ids = materialize(
        add_running_aggregates(
            members.filter("id = root").select("root"),
            [],
            ["root"],
            cluster_id=position(),
        )
    )
    return lookup(members, cluster_ids, ["root"]).select(
        "id", F.col("cluster_id").cast("int")
    )


def _shortest_links_between_groups(edges: DataFrame) -> DataFrame:
    """Return the shortest edge (``link``) between each pair of distinct components."""
    pairs = edges.filter("one != other").groupBy(
        F.least(*ENDPOINT_COLUMNS).alias("one"),
        F.greatest(*ENDPOINT_COLUMNS).alias("other"),
    )
    return pairs.agg(F.min("link").alias("link"))


def _contract_bands(forest: DataFrame) -> DataFrame:
    """Assign each edge a ``band`` and map its endpoints to the clusters formed by earlier bands.

    Each cluster is a struct of its lowest ``id`` and its ``size``.
    """
    edges_per_band = max_group_rows(forest.sparkSession)
    with_sort_key = forest.withColumn("order", F.struct("distance", *ENDPOINT_COLUMNS))
    singletons = [
        F.struct(
            F.col(endpoint).alias("id"), F.lit(1).cast("long").alias("size")
        ).alias(endpoint)
        for endpoint in ENDPOINT_COLUMNS
    ]
    ranked = add_running_aggregates(with_sort_key, [], ["order"], place=position())
    edges = materialize(
        ranked.select(
            F.expr(f"(place - 1) div {edges_per_band} AS band"), "distance", *singletons
        )
    )
    last_band = math.ceil(edges.count() / edges_per_band) - 1
    for bit in reversed(range(max(last_band, 0).bit_length())):
        half = F.shiftright("band", bit)
        # Key the clusters merged in the lower half of each band range by the upper half, which looks them up.
        node_keys = [
            F.struct((half + 1).alias("half"), F.col(endpoint).alias("cluster"))
            for endpoint in ENDPOINT_COLUMNS
        ]
        roots = connected_components(edges.filter(half % 2 == 0).select(*node_keys))
        merged_cluster = F.struct(
            F.min("node.cluster.id").alias("id"),
            F.sum("node.cluster.size").alias("size"),
        ).alias("grown")
        cluster_mapping = materialize(
            lookup(
                roots, materialize(roots.groupBy("root").agg(merged_cluster)), ["root"]
            ).drop("root")
        )
        previous_edges = edges
        for endpoint in ENDPOINT_COLUMNS:
            keyed_edges = edges.withColumn(
                "node", F.struct(half.alias("half"), F.col(endpoint).alias("cluster"))
            )
            edges = lookup(keyed_edges, cluster_mapping, ["node"], "left").withColumn(
                endpoint, F.coalesce("grown", endpoint)
            )
            edges = edges.select(*previous_edges.columns)
        edges = materialize(edges)
        release_scratch_tables(previous_edges, cluster_mapping)
    return edges


def _merge_band_clusters(band: pa.Table) -> pa.Table:
    """Merge a band's clusters in distance order using union-find, keeping the lower root id as the parent."""
    parents, sizes, merges = {}, {}, []

    def find_root(cluster: dict):
        node = cluster["id"]
        sizes.setdefault(node, cluster["size"])
        while (parent := parents.get(node, node)) != node:
            parents[node] = node = parents.get(parent, parent)
        return node

    for edge in band.sort_by("distance").to_pylist():
        low_root, high_root = sorted(
            find_root(edge[endpoint]) for endpoint in ENDPOINT_COLUMNS
        )
        parents[high_root] = low_root
        sizes[low_root] += sizes[high_root]
        merges.append(
            {
                "id": high_root,
                "parent": low_root,
                "height": edge["distance"],
                "size": sizes[low_root],
            }
        )
    id_type = band["one"].type.field("id").type
    return pa.Table.from_pylist(
        merges,
        pa.schema({"id": id_type, "parent": id_type, "height": "f8", "size": "i8"}),
    )
