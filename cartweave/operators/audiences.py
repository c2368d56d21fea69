"""Sketches and similarity search for product audiences (each product's distinct buyers)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartweave.functions.times import utc_quarter
from cartweave.operators.joins import join_lookup
from cartweave.operators.pairs import pairs_within
from cartweave.workspace import materialize

# A sketch is exact up to 2**13 customers, with about 1% relative error beyond that.
SKETCH_BITS = 13

# One column per 64-bit word of an audience's bitmap signature.
_SIGNATURE_COLUMNS = [f"word_{index}" for index in range(4)]


def quarterly_sketches(purchases: DataFrame) -> DataFrame:
    """Build a theta ``sketch`` of the customers for each product and UTC quarter.

    Unlike HyperLogLog, a theta sketch gives the same estimate regardless of row order.
    """
    valid_purchases = purchases.dropna(subset=["customer_code", "asin", "ordered_at"])
    # Hash the customer code first because the sketch ignores empty strings.
    sketch = F.theta_sketch_agg(F.xxhash64("customer_code"), SKETCH_BITS).alias(
        "sketch"
    )
    return valid_purchases.groupBy(
        "asin", utc_quarter("ordered_at").alias("period")
    ).agg(sketch)


def estimate_buyers_by_quarter(sketches: DataFrame) -> DataFrame:
    """Estimate the ``buyers`` of each product in each quarter."""
    return sketches.select(
        "asin", "period", F.theta_sketch_estimate("sketch").alias("buyers")
    )


def estimate_distinct_buyers(
    sketches: DataFrame, quarters: Sequence[str] | None = None
) -> DataFrame:
    """Estimate each product's distinct ``buyers`` across the given quarters (all by default)."""
    selected = (
        sketches
        if quarters is None
        else sketches.filter(F.col("period").isin(*quarters))
    )
    buyers = F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_BITS))
    return selected.groupBy("asin").agg(buyers.alias("buyers"))


def find_similar_audiences(
    purchases: DataFrame, min_jaccard: float = 0.4, min_customers: int = 5
) -> DataFrame:
    """Return ``(asin_a, asin_b, jaccard)`` for all pairs whose audiences meet ``min_jaccard``."""
    audience = materialize(
        purchases.select("asin", "customer_code").dropna().distinct()
    )
    candidates = materialize(
        prefix_filter_candidates(audience, min_jaccard, min_customers)
        .filter(F.col("smaller_size") / F.col("larger_size") >= min_jaccard)
        .distinct()
    )
    customers = join_lookup(audience.toDF("smaller", "customer"), candidates, "smaller")
    overlap = join_lookup(
        customers, audience.toDF("larger", "customer"), ["larger", "customer"]
    )
    return (
        overlap.groupBy("smaller", "smaller_size", "larger", "larger_size")
        .agg(F.count("*").alias("shared"))
        .select(
            F.least("smaller", "larger").alias("asin_a"),
            F.greatest("smaller", "larger").alias("asin_b"),
            F.expr("shared / (smaller_size + larger_size - shared)").alias("jaccard"),
        )
        .filter(F.col("jaccard") >= min_jaccard)
    )


def prefix_filter_candidates(
    audience: DataFrame, min_jaccard: float, min_customers: int
) -> DataFrame:
    """Generate candidate pairs by prefix filtering, with no false negatives (Xiao et al., 2008).

    With customers sorted by ascending frequency, two audiences that overlap in n customers must
    share one before their last n - 1. Very frequent buyers sort last and generate no candidates.
    Customers of equal frequency are grouped, which avoids sorting a best seller's audience.
    Pairs whose bitmap signatures rule out a match are pruned as they are generated.
    """
    frequencies = audience.groupBy("customer_code").agg(F.count("*").alias("products"))
    members = materialize(join_lookup(audience, frequencies, "customer_code"))
    product_window = Window.partitionBy("asin")
    suffix_size = F.sum("count").over(product_window.orderBy(F.desc("products")))
    prefix_groups = (
        members.groupBy("asin", "products")
        .count()
        .withColumns(
            {
                "size": F.sum("count").over(product_window),
                "remaining": suffix_size + 1e-9,
            }
        )
        .filter((F.col("size") >= min_customers) & (F.col("products") > 1))
        .filter(F.col("remaining") >= min_jaccard * F.col("size"))
    )
    # The smaller audience of a pair needs a higher overlap fraction, so its prefix is shorter.
    in_short_prefix = F.col("remaining") >= 2 * min_jaccard / (1 + min_jaccard) * F.col(
        "size"
    )
    prefixes = join_lookup(members, prefix_groups, ["asin", "products"])
    prefixes = materialize(
        prefixes.select("customer_code", "size", "asin", in_short_prefix.alias("leads"))
    )
    short_prefix_customers = prefixes.filter("leads").select("customer_code").distinct()
    matching_prefixes = join_lookup(
        prefixes, short_prefix_customers, "customer_code", "left_semi"
    )
    with_signatures = join_lookup(
        matching_prefixes, _bitmap_signatures(audience), "asin"
    ).select(
        "customer_code",
        F.struct("size", "asin", *_SIGNATURE_COLUMNS).alias("product"),
        "leads",
    )
    pairs = pairs_within(materialize(with_signatures), ["customer_code"], "product")
    hamming_distance = F.expr(
        " + ".join(
            f"bit_count(first.{word} ^ second.{word})" for word in _SIGNATURE_COLUMNS
        )
    )
    max_distance = (1 - min_jaccard) / (1 + min_jaccard) * F.expr(
        "first.size + second.size"
    ) + 1e-6
    return pairs.filter(hamming_distance <= max_distance).selectExpr(
        "first.size AS smaller_size",
        "first.asin AS smaller",
        "second.size AS larger_size",
        "second.asin AS larger",
    )


def _bitmap_signatures(audience: DataFrame) -> DataFrame:
    """Build a bitmap signature per product by XOR-ing one hashed bit for each customer.

    Shared customers cancel out, so the Hamming distance between two signatures is a lower bound on
    the size of their audiences' symmetric difference (Sandes, Teodoro and Melo, 2020).
    """
    bit = f"int(pmod(xxhash64(customer_code), {64 * len(_SIGNATURE_COLUMNS)})) AS bit"
    words = (
        F.expr(
            f"bit_xor(if(bit div 64 = {index}, shiftleft(1L, bit % 64), 0L)) AS {word}"
        )
        for index, word in enumerate(_SIGNATURE_COLUMNS)
    )
    return audience.selectExpr("asin", bit).groupBy("asin").agg(*words)
