"""What customers buy together, and what to offer them next.

Both jobs look at which products a customer has bought, not how often or how many.
Pairs are counted without ever listing a customer's pairs as rows: rare products
are pruned first, because a pair cannot have more buyers than its rarer product.
What remains of the customers' baskets is multiplied block by block as a matrix, so
a customer with very many products costs one more row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.session import ensure_checkpoint_dir

# Baskets multiplied at once, and products on each side of a tile of the product. Sums stay exact in single precision.
BASKETS = 4096
TILE = 2048


def purchases(orders: DataFrame) -> DataFrame:
    """Each customer with each product bought, once; written, because several steps read it."""
    ensure_checkpoint_dir(orders.sparkSession)
    return orders.select("user_uuid", "product_code").dropna().distinct().checkpoint()


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column and the row that each belongs to."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(column)), sizes)


def _pair_counts(baskets: DataFrame, products: int) -> DataFrame:
    """Number of baskets that hold both of two products, for product numbers ``a < b``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BASKETS):
                numbers, rows = _lists(whole.column("basket").slice(start, BASKETS))
                height = min(BASKETS, whole.num_rows - start)
                tiles = []
                for low in range(0, products, TILE):
                    tile = np.zeros((height, min(TILE, products - low)), np.float32)
                    inside = (numbers >= low) & (numbers < low + TILE)
                    tile[rows[inside], numbers[inside] - low] = 1
                    tiles.append(tile)
                    for at, left in enumerate(tiles):
                        both = left.T @ tile
                        a, b = np.nonzero(both)
                        n = both[a, b].astype(np.int64)
                        a, b = a + at * TILE, b + low
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c[a < b]) for c in (a, b, n)], names=["a", "b", "customers_both"]
                        )

    counts = baskets.select("basket").mapInArrow(count, "a long, b long, customers_both long")
    return counts.groupBy("a", "b").agg(F.sum("customers_both").alias("customers_both"))


def product_pairs(bought: DataFrame, min_percent: float = 1.0) -> DataFrame:
    """Pairs of products that at least ``min_percent`` percent of all customers buy both of.

    ``bought`` is what ``purchases`` returns. Products that sell to fewer
    customers are left out first. At most 100 / min_percent times the mean
    number of products per customer remain, so their list may go to every task.
    """
    spark = bought.sparkSession
    customers = bought.select("user_uuid").distinct().count()
    enough = F.lit(float(min_percent)) * customers / 100
    buyers = bought.groupBy("product_code").agg(F.count(F.lit(1)).alias("n"))
    frequent = sorted((r.product_code, r.n) for r in buyers.filter(F.col("n") >= enough).collect())
    numbered = spark.createDataFrame(
        [(number, *product) for number, product in enumerate(frequent)], "number int, product_code string, n long"
    )
    baskets = bought.join(F.broadcast(numbered), "product_code").groupBy("user_uuid").agg(
        F.collect_list("number").alias("basket")
    )
    pairs = _pair_counts(baskets, len(frequent)).filter(F.col("customers_both") >= enough)
    for side in ("a", "b"):
        named = numbered.select(
            F.col("number").alias(side), F.col("product_code").alias(f"product_{side}"), F.col("n").alias(f"customers_{side}")
        )
        pairs = pairs.join(F.broadcast(named), side)
    lift = F.col("customers_both").cast("double") * customers / (F.col("customers_a").cast("double") * F.col("customers_b"))
    return pairs.select("product_a", "product_b", "customers_both", "customers_a", "customers_b", lift.alias("lift"))


def products_bought_together(orders: DataFrame, min_percent: float = 1.0) -> DataFrame:
    """Product pairs with the customers who buy both, either, and the lift over chance."""
    return product_pairs(purchases(orders), min_percent)


def product_recommendations(
    orders: DataFrame, products: DataFrame, k: int = 10, min_percent: float = 0.2, prior: float = 1000.0
) -> DataFrame:
    """The ``k`` available products that each customer has not bought and is likeliest to buy next.

    For every product a customer has bought, the chance of buying another is
    the share of its buyers who did, drawn towards the product's overall
    share as if ``prior`` more buyers had behaved like everyone. The chances
    are averaged over what the customer has bought. Shares come from pairs that
    ``min_percent`` percent of the customers buy; other pairs count as unrelated.

    Products without a related purchase rank by their number of buyers, so a
    customer's list is found among the related products and the best sellers,
    without scoring the whole catalogue.
    """
    bought = purchases(orders)
    spark = bought.sparkSession
    on_sale = products.filter(F.col("removed") == "Still_available").select("product_code").dropna().distinct()
    buyers = bought.groupBy("product_code").agg(F.count(F.lit(1)).alias("n"))
    # One row per product of the catalogue or of the orders.
    known = buyers.join(on_sale.withColumn("on_sale", F.lit(True)), "product_code", "full").select(
        "product_code", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("on_sale", F.lit(False)).alias("on_sale")
    )
    listed = known.orderBy(F.col("n").desc(), "product_code").collect()
    codes = [r.product_code for r in listed]
    sold, available = np.array([r.n for r in listed], float), np.array([r.on_sale for r in listed], bool)
    customers = max(1, bought.select("user_uuid").distinct().count())
    numbers = {code: number for number, code in enumerate(codes)}

    pairs = product_pairs(bought, min_percent).select("product_a", "product_b", "customers_both").toPandas()
    a, b = (pairs[c].map(numbers).to_numpy(np.int64) for c in ("product_a", "product_b"))
    both = pairs["customers_both"].to_numpy(float)
    source, related, shared = np.concatenate([a, b]), np.concatenate([b, a]), np.concatenate([both, both])
    order = np.argsort(source, kind="stable")
    related, pull = related[order], (shared / (sold[source] + prior))[order]
    ends = np.searchsorted(source[order], np.arange(len(codes) + 1))
    # What an unrelated product gets from each purchase, as a multiple of its overall share.
    base = prior / (sold + prior)
    share = sold / customers
    best_sellers = np.flatnonzero(available)

    def recommend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            users, ranks, chosen = [], [], []
            for at, basket in enumerate(batch.column("basket")):
                own = basket.values.to_numpy(zero_copy_only=False)
                near = np.concatenate([related[ends[p] : ends[p + 1]] for p in own])
                pulls = np.concatenate([pull[ends[p] : ends[p + 1]] for p in own])
                options, place = np.unique(np.concatenate([near, best_sellers[: k + len(own)]]), return_inverse=True)
                score = share[options] * base[own].sum() + np.bincount(place[: len(near)], pulls, len(options))
                open_ = available[options] & ~np.isin(options, own)
                options, score = options[open_], score[open_]
                top = options[np.lexsort((options, -score))[:k]]
                users += [at] * len(top)
                ranks += range(1, len(top) + 1)
                chosen += top.tolist()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("user_uuid").take(pa.array(users, pa.int64())),
                    pa.array(ranks, pa.int32()),
                    pa.array([codes[c] for c in chosen], pa.string()),
                ],
                names=["user_uuid", "recommendation_rank", "product_code"],
            )

    numbered = spark.createDataFrame(list(numbers.items()), "product_code string, number int")
    baskets = bought.join(F.broadcast(numbered), "product_code").groupBy("user_uuid").agg(
        F.collect_list("number").alias("basket")
    )
    return baskets.mapInArrow(recommend, "user_uuid string, recommendation_rank int, product_code string")
