"""Distribution statistics over order lines: sketches, quantiles and outliers.

All three are grouped aggregates whose buffers combine map-side (HyperLogLog++
registers, Greenwald-Khanna summaries, running moments), so a product that
owns a large share of the lines never lands in one task. Outliers join the
per-product moments back to the lines on the product key; the skewed product
is split by adaptive execution's skew-join handling rather than by a window
over the whole product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.session import ensure_checkpoint_dir

# Size of the distinct-count sketch: 2**13 registers, about 1.2% standard error; small groups are counted exactly.
DISTINCT_LOG_SIZE = 13
# Rank accuracy of the quantile summaries: error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
Z_LIMIT = 3.0


def approx_distinct_buyers(lines: DataFrame, log_size: int = DISTINCT_LOG_SIZE) -> DataFrame:
    """Estimated distinct customers per (product_id, month) from (product_id, month, customer_id) lines."""
    return lines.groupBy("product_id", "month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", log_size)).alias("approx_customers"))


def approx_quantity_quantiles(silver_details: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Line count and approximate 50th, 90th and 99th percentile of quantity per product."""
    q = F.percentile_approx("quantity_ordered", [0.5, 0.9, 0.99], accuracy)
    agg = silver_details.groupBy("product_id").agg(F.count(F.lit(1)).alias("line_count"), q.alias("_q"))
    return agg.select(
        "product_id", F.col("line_count").cast("long"),
        *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["p50_quantity", "p90_quantity", "p99_quantity"])])


def outliers(silver_details: DataFrame, z_limit: float = Z_LIMIT) -> DataFrame:
    """Lines whose quantity lies more than ``z_limit`` sample standard deviations from its product's mean."""
    moments = silver_details.groupBy("product_id").agg(
        F.avg("quantity_ordered").alias("_mean"), F.stddev_samp("quantity_ordered").alias("_sd"))
    # Kept, one row per product, so that the join sees a plain table and Spark can split a hot product's lines.
    ensure_checkpoint_dir(silver_details.sparkSession)
    moments = moments.filter(F.col("_sd").isNotNull() & (F.col("_sd") > 0)).checkpoint()
    z = (F.col("quantity_ordered") - F.col("_mean")) / F.col("_sd")
    return (silver_details.select("order_detail_id", "product_id", "quantity_ordered")
            .join(moments, "product_id")
            .select("order_detail_id", "product_id", "quantity_ordered", z.cast("double").alias("z_score"))
            .filter(F.abs(F.col("z_score")) > F.lit(z_limit)))
