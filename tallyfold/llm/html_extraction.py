"""Main text extraction from web pages using site style trees (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree whose nodes are positions in the page layout. Template nodes have the same
structure and text on every page, so their entropy is low, while article content varies between pages. The tree is
built by partial aggregation, which spreads a host of any size across all tasks, and is then used to prune each page.

Entropy cannot detect rotating adverts or reader comments, which vary as much as articles, and gives no signal for
single-page hosts. Semantic markup, where present, therefore also contributes to an element's importance.
"""

from collections import ChainMap, defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.columns import isolate_columns, restore_columns, split_url
from tallyfold.llm.html_outline import BOILERPLATE_TAGS, Element, digest, parse_outline
from tallyfold.operators.core.joins import fits_broadcast, lookup
from tallyfold.workspace import materialize, release_scratch_tables

ROOT = 0
# A node with n styles takes ATTENUATION^n of its importance from its content and the rest from its presentation.
ATTENUATION = 0.9
# Importance multiplier for text outside the article, on pages with article markup.
OUTSIDE_ARTICLE_WEIGHT = 0.4
# Importance multiplier for a subtree whose id, class or role only partly consists of boilerplate keywords.
SUSPECT_WEIGHT = 0.7
# Score divisors for main content selection: for text inside boilerplate, and for text on every page of the host.
FURNITURE_HANDICAP, TEMPLATE_HANDICAP = 100, 1000
PAGES_PER_TASK = 4096
# Nodes on at least this fraction of a host's pages are joined to all its pages; rarer nodes only to their own pages.
COMMON_NODE_FRACTION = 0.02
OBSERVATION_TYPE = pa.struct(
    [("node", pa.int64()), ("is_style", pa.bool_()), ("feature", pa.int64())]
)


class NodeImportance(NamedTuple):
    """Importance scores of a style tree node. The defaults apply to unseen nodes and give their content full weight."""

    content: float = 1.0
    presentation: float = 0.0
    presentation_weight: float = 0.0


def build_site_style_trees(
    pages: DataFrame, min_fraction: float = COMMON_NODE_FRACTION
) -> DataFrame:
    """Compute, per ``site`` (host hash), the ``NodeImportance`` of all ``nodes`` that occur on more than one page.

    For a node on ``m`` pages, presentation importance is the entropy of its styles (the kinds of children it has), and
    content importance is 1 minus the mean entropy of its text blocks, both with log base ``m``. Pages without a host
    are ignored.

    Nodes on at least ``min_fraction`` of the host's pages share one row, whose size is therefore bounded by
    ``1 / min_fraction`` times the mean page size. Every other node gets its own row, keyed by ``rare_node``. The
    fraction only affects how a tree is stored, never which text is extracted.
    """
    return _aggregate_style_trees(_extract_page_observations(pages), min_fraction)


def extract_main_text(
    pages: DataFrame, trees: DataFrame | None = None, threshold: float = 0.5
) -> DataFrame:
    """Add a ``text`` column with the main text of ``html``, pruned using the style tree of the ``url`` host.

    Trees are built from ``pages`` unless precomputed ones are given. A subtree is pruned if its importance is below
    ``threshold`` times that of the page's main content, the element with the highest-scoring prose. Because the cutoff
    is relative, a host whose pages are all duplicates still keeps its article. Character references are decoded,
    whitespace within a block is collapsed to one space, and blocks are joined in document order by two newlines.

    Null or empty pages yield empty text. Pages whose URL is null or has no host are scored on markup alone. There is no
    limit on page length or nesting depth, duplicate rows are preserved, and ties for main content go to the first
    candidate. Empty input yields empty output.
    """

    def extract_batch(
        htmls: pa.Array, sites: pa.Array, nodes: pa.Array, own_nodes: pa.Array
    ) -> pa.Array:
        cache = {}

        def extract_page(
            page: pa.Scalar,
            site: int | None,
            site_nodes: pa.Scalar,
            page_nodes: pa.Scalar,
        ) -> str:
            if site not in cache:
                cache[site] = _parse_importances(site_nodes)
            tree = (
                ChainMap(_parse_importances(page_nodes), cache[site])
                if page_nodes.is_valid
                else cache[site]
            )
            return _extract_page_text(page.as_py(), tree, threshold)

        return pa.array(
            map(extract_page, htmls, sites.to_pylist(), nodes, own_nodes),
            pa.string(),
            size=len(htmls),
        )

    observations = _extract_page_observations(pages)
    if trees is None:
        observations = materialize(observations)
        trees = _aggregate_style_trees(observations, COMMON_NODE_FRACTION)
    by_site = trees.filter("rare_node IS NULL").select("site", "nodes")
    by_page = _rare_nodes_by_page(observations, trees)
    if not fits_broadcast(by_site):
        # Merge each page's common and rare nodes into one row, so the HTML is shuffled once rather than once per join.
        by_site, by_page = by_site.limit(0), _with_common_nodes(
            by_page, observations, by_site
        )
    release_scratch_tables(observations)

    df = isolate_columns(pages, "url", "html").withColumns(_page_columns())
    df = lookup(df, by_page, ["site", "page"], "left", PAGES_PER_TASK).join(
        F.broadcast(by_site), "site", "left"
    )
    text = F.arrow_udf(extract_batch, "string")("html", "site", "nodes", "own_nodes")
    return restore_columns(df.withColumn("text", text), pages, "text")


def _extract_page_observations(pages: DataFrame) -> DataFrame:
    """Return the style and text observations (``sightings``) of each ``page`` that belongs to a ``site``."""
    keyed_pages = pages.select("url", "html").withColumns(_page_columns()).dropna()
    observations = F.arrow_udf(
        _extract_observations,
        "array<struct<node: bigint, is_style: boolean, feature: bigint>>",
    )("html")
    return keyed_pages.select("site", "page", observations.alias("sightings"))


def _aggregate_style_trees(observations: DataFrame, min_fraction: float) -> DataFrame:
    exploded = observations.select("site", F.inline_outer("sightings"))
    feature_counts = exploded.groupBy("site", *OBSERVATION_TYPE.names).agg(
        F.count("*").alias("n")
    )
    nodes = feature_counts.groupBy("site", "node").agg(
        F.expr("sum(n) FILTER (WHERE is_style) AS m"),
        F.expr("count_if(is_style) AS n_styles"),
        F.expr("sum(n * ln(n)) FILTER (WHERE is_style) AS style_repetition"),
        F.expr(
            "coalesce(avg(ln(n)) FILTER (WHERE NOT is_style), 0) AS text_repetition"
        ),
    )
    nodes = materialize(nodes.filter("m > 1"))
    page_counts = nodes.filter(F.col("node") == ROOT).select(
        "site", F.col("m").alias("n_pages")
    )
    rare_node = F.when(
        F.col("m") < min_fraction * F.col("n_pages"), F.col("node")
    ).alias("rare_node")
    importance = F.struct(
        "node",
        F.expr("1 - text_repetition / ln(m) AS content"),
        F.expr("1 - style_repetition / (m * ln(m)) AS presentation"),
        (1 - F.pow(ATTENUATION, "n_styles")).alias("presentation_weight"),
    )
    grouped = lookup(nodes, page_counts, ["site"]).groupBy("site", rare_node)
    return materialize(grouped.agg(F.collect_list(importance).alias("nodes")))


def _rare_nodes_by_page(observations: DataFrame, trees: DataFrame) -> DataFrame:
    """Return one row per distinct page that has rare nodes, with those nodes' importances in ``own_nodes``."""
    rare_nodes = trees.filter("rare_node IS NOT NULL")
    rare_nodes = rare_nodes.select(
        "site", F.col("rare_node").alias("node"), F.col("nodes")[0].alias("importance")
    )
    page_nodes = (
        observations.select("site", "page", F.inline("sightings"))
        .filter("is_style")
        .select("site", "page", "node")
    )
    by_page = lookup(page_nodes, rare_nodes, ["site", "node"]).groupBy("site", "page")
    return materialize(by_page.agg(F.collect_set("importance").alias("own_nodes")))


def _with_common_nodes(
    rare_nodes: DataFrame, observations: DataFrame, by_site: DataFrame
) -> DataFrame:
    """Return one row per distinct page, with both its rare and its common nodes in ``own_nodes``."""
    page_nodes = observations.selectExpr(
        "site", "page", "array_distinct(sightings.node) AS places"
    )
    nodes_on_page = F.filter(
        "nodes", lambda entry: F.array_contains("places", entry.node)
    ).alias("own_nodes")
    common_nodes = lookup(
        page_nodes, by_site, ["site"], max_rows=PAGES_PER_TASK
    ).select("site", "page", nodes_on_page)
    merged = F.flatten(F.collect_set("own_nodes")).alias("own_nodes")
    by_page = materialize(
        common_nodes.union(rare_nodes).groupBy("site", "page").agg(merged)
    )
    release_scratch_tables(rare_nodes)
    return by_page


def _parse_importances(nodes: pa.Scalar) -> dict[int, NodeImportance]:
    return {node.pop("node"): NodeImportance(**node) for node in nodes.as_py() or ()}


def _page_columns() -> dict[str, Column]:
    """Return expressions for the ``site`` and ``page`` join keys and for ``html`` as valid UTF-8.

    A ``page`` hash collision within a site is harmless: the pages just receive each other's nodes as well.
    """
    return {
        "site": _site_hash(),
        "page": F.xxhash64("html"),
        "html": F.make_valid_utf8("html"),
    }


def _site_hash() -> Column:
    host, _, _ = split_url("url")
    return F.when(host != "", F.xxhash64(host))


def _extract_observations(htmls: pa.Array) -> pa.Array:
    """Return each page's observations: one style hash per node and one hash per distinct text block at that node."""

    def extract_features(page: str) -> list[tuple[int, bool, int]]:
        elements, blocks = parse_outline(page)
        styles = defaultdict(dict)
        for element in elements:
            styles[element.node].update(element.child_labels)
        text_features = {(owner.node, False, digest(text)) for owner, text in blocks}
        return [
            (node, True, digest(" ".join(labels))) for node, labels in styles.items()
        ] + sorted(text_features)

    return pa.array(
        (extract_features(page.as_py()) for page in htmls),
        pa.list_(OBSERVATION_TYPE),
        size=len(htmls),
    )


def _extract_page_text(
    page: str | None, tree: Mapping[int, NodeImportance], threshold: float
) -> str:
    elements, blocks = parse_outline(page)
    n_chars = dict.fromkeys(elements, 0)
    for owner, text in blocks:
        n_chars[owner] += len(text)
    has_article = any(element.in_article for element in elements)
    node_importance = {
        element: tree.get(element.node, NodeImportance()) for element in elements
    }
    weights = {
        element: _markup_weight(element, n_chars[element], has_article)
        for element in elements
    }
    text_importance = {
        element: node_importance[element].content * weights[element]
        for element in elements
    }

    scores = {
        e: n_chars[e] * (text_importance[e] + weights[e] / TEMPLATE_HANDICAP)
        for e in elements
    }
    main = _find_main_content(elements, scores, {} if has_article else tree)
    if not main:
        return ""
    cutoff = (
        threshold
        * sum(n_chars[e] * text_importance[e] for e in main)
        / sum(n_chars[e] for e in main)
        - 1e-9
    )
    composite, subtree_max = _composite_importance(
        elements, n_chars, text_importance, node_importance
    )
    retained = set(main)
    in_tables = set()
    in_main = {main[0]}
    ancestor = main[0]
    while ancestor := ancestor.parent:
        retained.add(ancestor)
    for element in elements:
        if element.parent in in_main:
            in_main.add(element)
        if (
            element.parent in retained
            and element not in retained
            and not element.is_furniture
        ):
            # Inside the article, keep a subtree whose values vary between pages even if its layout and labels do not.
            has_variable_text = (
                element.in_article or element in in_main
            ) and subtree_max[element] >= cutoff
            if element.parent in in_tables or (
                has_variable_text and element.tag == "table"
            ):
                in_tables.add(element)
            if (
                has_variable_text
                or element in in_tables
                or composite[element] >= cutoff
            ):
                retained.add(element)
    selected = {
        *main,
        *in_tables,
        *(
            e
            for e in retained
            if text_importance[e] >= cutoff and weights[e] >= threshold
        ),
    }
    return "\n\n".join(text for owner, text in blocks if owner in selected)


def _markup_weight(element: Element, n_chars: int, page_has_article: bool) -> float:
    """Weight an element's direct text from 0 to 1 by its markup. Links outside an article count as navigation."""
    if element.in_article:
        return 1.0
    non_link_fraction = max(0.0, 1 - element.link_chars / max(n_chars, 1))
    return non_link_fraction * (
        OUTSIDE_ARTICLE_WEIGHT if page_has_article and element.tag != "h1" else 1.0
    )


def _find_main_content(
    elements: list[Element],
    scores: Mapping[Element, float],
    tree: Mapping[int, NodeImportance],
) -> list[Element]:
    """Return the highest-scoring container followed by its prose elements, or ``[]`` if the page is all boilerplate.

    A page-wide wrapper may be a form or have a boilerplate name (``sidebar-layout``), so its descendants are penalised
    rather than excluded. A boilerplate element of any tag is itself a candidate if it has paragraph children and is in
    ``tree``, meaning that it recurs across pages.
    """
    containers = {}
    factors = {None: 1.0}
    members = defaultdict(list)
    totals = defaultdict(float)
    for element in elements:
        containers[element] = container = (
            containers[element.parent] if element.is_prose else element
        )
        members[container].append(element)
        factors[element] = factors[element.parent] / (
            FURNITURE_HANDICAP if element.is_furniture else 1
        )
        if not container.is_furniture or (
            "p" in container.child_labels and container.node in tree
        ):
            totals[container] += factors[element] * scores[element]
        elif element.tag in BOILERPLATE_TAGS:
            factors[element] = 0.0
    best = max(
        totals,
        key=lambda e: totals[e] * (FURNITURE_HANDICAP / 2 if e.in_article else 1),
    )
    return members[best] if totals[best] > 0 else []


def _composite_importance(
    elements: list[Element],
    n_chars: Mapping[Element, int],
    text_importance: Mapping[Element, float],
    node_importance: Mapping[Element, NodeImportance],
) -> tuple[dict[Element, float], dict[Element, float]]:
    """Return the composite importance and the maximum text importance of each subtree.

    Composite importance blends an element's presentation importance with the length-weighted mean importance of its
    direct text and its children.
    """
    length = defaultdict(int, n_chars)
    weighted_sum = defaultdict(
        float,
        {element: n_chars[element] * text_importance[element] for element in elements},
    )
    composite = {}
    subtree_max = defaultdict(
        float, {e: text_importance[e] for e in elements if n_chars[e]}
    )
    for element in reversed(elements):
        (_, presentation, weight), discount = node_importance[element], (
            SUSPECT_WEIGHT if element.is_suspect else 1.0
        )
        composite[element] = discount * (
            weight * presentation
            + (1 - weight) * weighted_sum[element] / max(length[element], 1)
        )
        subtree_max[element] *= discount
        if not element.is_furniture:
            length[element.parent] += length[element]
            weighted_sum[element.parent] += length[element] * composite[element]
            subtree_max[element.parent] = max(
                subtree_max[element.parent], subtree_max[element]
            )
    return composite, subtree_max
