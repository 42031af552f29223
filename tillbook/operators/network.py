"""The co-purchase graph: products are nodes, and edges are weighted by shared basket count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tillbook.operators.baskets import (
    PAIR_COLUMNS,
    Baskets,
    symmetrize_pairs,
    join_pair_attributes,
)
from tillbook.operators.components import connected_components
from tillbook.operators.lookups import join_lookup
from tillbook.operators.sales import sum_columns
from tillbook.session import materialize, materialize_as_table

# PageRank iterations between checkpoints. They run as one query, which shuffles the edges once.
CHECKPOINT_INTERVAL = 5
# Target number of edges per salt value, so a high-degree node is spread across tasks.
TIES_PER_GROUP = 10_000


def product_families(
    baskets: Baskets, products: DataFrame, min_orders: int = 2, min_overlap_pct: int = 5
) -> DataFrame:
    """Group products into families, the connected components of the filtered co-purchase graph.

    An edge is kept if the two products share at least ``min_orders`` baskets, and those are at
    least ``min_overlap_pct`` percent of the baskets containing either (Jaccard similarity).
    """
    basket_counts = materialize(
        baskets.per_product().join(products, "product_id", "left_semi")
    )
    edges = materialize(
        join_pair_attributes(
            materialize(baskets.pairs(min_orders)), basket_counts, "baskets"
        )
        .where(
            f"100 * pair_orders >= {min_overlap_pct} * (baskets_a + baskets_b - pair_orders)"
        )
        .select(*PAIR_COLUMNS)
    )
    members = materialize(connected_components(edges).toDF("product_id", "family"))
    family_sizes = materialize(members.groupBy("family").agg(count("*").alias("size")))
    return (
        products.join(
            join_lookup(members, family_sizes, "family", "product_id"),
            "product_id",
            "left",
        )
        .join(
            symmetrize_pairs(edges).groupBy("product_id").count(), "product_id", "left"
        )
        .selectExpr(
            "product_id",
            "coalesce(family, product_id) AS family_id",
            "coalesce(size, 1) AS family_size",
            "coalesce(count, 0) AS link_count",
        )
    )


def product_centrality(
    baskets: Baskets, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the degree, total edge weight and weighted PageRank of each connected product.

    Edges from bulk baskets are never enumerated. Contributions are summed per basket, and each
    product receives that sum minus its own, which is equivalent to propagating along every pair.
    """
    pairs = materialize(baskets.regular_pairs())
    # Assign numeric node IDs once, because they are faster to shuffle and compare than strings.
    nodes = materialize(
        _compute_degrees(baskets, pairs)
        .withColumn("node", monotonically_increasing_id())
        .withColumn("salts", ceil(col("partners") / TIES_PER_GROUP))
    )
    sources = nodes.selectExpr(
        "product_id", "node AS source", "salts AS own_salts", "total_weight"
    )
    targets = nodes.selectExpr("product_id AS partner_id", "node", "salts")
    outgoing_edges = join_lookup(
        symmetrize_pairs(pairs, "pair_orders"), sources, "product_id", "partner_id"
    )
    edges = materialize(
        join_lookup(outgoing_edges, targets, "partner_id", "product_id").selectExpr(
            "source",
            "pmod(xxhash64(node), own_salts) AS salt",
            "pair_orders / total_weight AS share",
            "node",
            "salts",
        )
    )
    bulk_members = (
        None
        if baskets.bulk is None
        else materialize(baskets.bulk.join(nodes, "product_id"))
    )

    num_nodes = max(nodes.count(), 1)
    next_score = ((1 - damping) / num_nodes + damping * F.sum("inflow")).alias("score")
    scores = nodes.withColumn("score", lit(1 / num_nodes))
    for step in range(1, steps + 1):
        scores = (
            _compute_rank_contributions(scores, edges, bulk_members)
            .groupBy("node", "salts")
            .agg(next_score)
        )
        if bulk_members is not None or step % CHECKPOINT_INTERVAL == 0:
            scores = materialize_as_table(scores)
    return nodes.join(scores.select("node", "score"), "node").drop("node", "salts")


def _compute_rank_contributions(
    scores: DataFrame, edges: DataFrame, bulk_members: DataFrame | None
) -> DataFrame:
    """Compute the PageRank contribution each product receives from each edge and bulk basket."""
    salted_scores = scores.selectExpr(
        "node AS source", "explode(sequence(0, salts - 1)) AS salt", "score"
    )
    # A shuffle hash join on the scores (one row per product) avoids sorting the edges every step.
    edge_contribs = edges.join(
        salted_scores.hint("shuffle_hash"), ["source", "salt"]
    ).selectExpr("node", "salts", "score * share AS inflow")
    if bulk_members is None:
        return edge_contribs
    bulk_contribs = bulk_members.join(
        scores.select("node", "score"), "node"
    ).selectExpr("order_id", "node", "salts", "score / total_weight AS paid")
    basket_totals = materialize(
        bulk_contribs.groupBy("order_id").agg(F.sum("paid").alias("pool"))
    )
    return edge_contribs.union(
        bulk_contribs.join(basket_totals, "order_id").selectExpr(
            "node", "salts", "pool - paid"
        )
    )


def _compute_degrees(baskets: Baskets, regular_pairs: DataFrame) -> DataFrame:
    """Compute the degree (``partners``) and ``total_weight`` of each product that has an edge."""
    partial_degrees = symmetrize_pairs(regular_pairs, "pair_orders").selectExpr(
        "product_id", "1 AS partners", "pair_orders AS total_weight"
    )
    if baskets.bulk is not None:
        bulk_with_sizes = join_lookup(
            baskets.bulk, baskets.bulk_sizes(), "order_id", "product_id"
        )
        double_counted_pairs = baskets.shared_bulk(regular_pairs, needed=lit(1))
        for adjustment in (
            bulk_with_sizes.selectExpr("product_id", "size - 1 AS total_weight"),
            _count_bulk_partners(baskets.bulk, bulk_with_sizes),
            symmetrize_pairs(double_counted_pairs).selectExpr(
                "product_id", "-1 AS partners"
            ),
        ):
            partial_degrees = partial_degrees.unionByName(
                adjustment, allowMissingColumns=True
            )
    return (
        partial_degrees.groupBy("product_id")
        .agg(*sum_columns("partners", "total_weight"))
        .where("partners > 0")
    )


def _count_bulk_partners(bulk: DataFrame, bulk_with_sizes: DataFrame) -> DataFrame:
    """Count the distinct products that co-occur with each product in bulk baskets.

    A product's largest basket is counted from its ``size``, and only its other baskets are
    expanded to find additional partners. Products in exactly the same bulk baskets have the same
    count, so it is computed once per group, identified by a 128-bit digest of the order IDs.
    """
    digest = struct(*(bit_xor(xxhash64(lit(seed), "order_id")) for seed in (0, 1)))
    products = materialize(
        bulk_with_sizes.groupBy("product_id").agg(
            digest.alias("circle"),
            F.max("size").alias("size"),
            max_by("order_id", struct("size", "order_id")).alias("largest"),
        )
    )
    extra_partner_counts = materialize(
        products.groupBy("circle", "largest")
        .agg(F.min("product_id").alias("product_id"))
        .join(bulk, "product_id")
        .where("order_id != largest")
        .join(bulk.toDF("order_id", "partner_id"), "order_id")
        .join(
            bulk.toDF("largest", "partner_id"), ["largest", "partner_id"], "left_anti"
        )
        .groupBy("circle")
        .agg(count_distinct("partner_id").alias("more"))
    )
    return products.join(extra_partner_counts, "circle", "left").selectExpr(
        "product_id", "size - 1 + coalesce(more, 0) AS partners"
    )
