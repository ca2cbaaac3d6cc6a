"""Score distributions per model and group: Gaussian kernel density on a
fixed grid, equal-width density histograms, and a histogram that builds up
as rows accumulate in row order.

Rows are first reduced to counts per distinct value (partial aggregation),
so the grid and bin work is proportional to distinct scores, not rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.operators.ranking import dense_positions, prefix_sums

SQRT_2PI = math.sqrt(2.0 * math.pi)


def _kept(scored: DataFrame) -> DataFrame:
    return scored.filter(F.col("score").isNotNull() & F.col("group").isNotNull())


def nrd0_bandwidth(scored: DataFrame, keys=("model_id", "group")) -> DataFrame:
    """Silverman's rule of thumb per key: 0.9 lo n^(-1/5), lo = min(sd, IQR / 1.34),
    falling back to sd, then |first score| (in row_id order), then 1.  Keys with n >= 2."""
    keys = list(keys)
    stats = _kept(scored).groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.percentile("score", F.array(F.lit(0.25), F.lit(0.75))).alias("_q"),
        F.stddev_samp("score").alias("_sd"),
        F.min_by("score", "row_id").alias("_first"))
    sd = F.col("_sd")
    iqr = (F.col("_q")[1] - F.col("_q")[0]) / 1.34
    lo = F.least(sd, iqr)
    lo = (F.when(lo > 0, lo).when(sd > 0, sd)
          .when(F.abs(F.col("_first")) > 0, F.abs(F.col("_first"))).otherwise(F.lit(1.0)))
    return (stats.filter(F.col("n") >= 2)
            .select(*keys, "n", (0.9 * lo * F.pow(F.col("n"), -0.2)).alias("bw")))


def kernel_density(scored: DataFrame, grid_step: float = 0.01, grid_max: float = 1.0,
                   keys=("model_id", "group")) -> DataFrame:
    """Gaussian kernel density per key at grid points 0, step, ..., grid_max."""
    keys = list(keys)
    bw = nrd0_bandwidth(scored, keys)
    counts = _kept(scored).groupBy(*keys, "score").agg(F.count("*").alias("c"))
    steps = int(round(grid_max / grid_step))
    grid = F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("_i")
    z = (F.col("g") - F.col("score")) / F.col("bw")
    return (counts.join(bw, keys)
            .select(*keys, "score", "c", "n", "bw", grid)
            .withColumn("g", F.round(F.col("_i") * grid_step, 10))
            .groupBy(*keys, "g", "bw", "n")
            .agg(F.sum(F.col("c") * F.exp(-0.5 * z * z)).alias("_s"))
            .select(*keys, "g", "bw", (F.col("_s") / (F.col("n") * F.col("bw") * SQRT_2PI))
                    .alias("density")))


def density_histogram(scored: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width bins over each model's score range; density = count / (n_group w)."""
    kept = _kept(scored)
    rng = kept.groupBy("model_id").agg(F.min("score").alias("_min"), F.max("score").alias("_max"))
    w = F.when(F.col("_max") > F.col("_min"), (F.col("_max") - F.col("_min")) / bins).otherwise(1.0)
    counts = kept.groupBy("model_id", "group", "score").agg(F.count("*").alias("c"))
    binned = (counts.join(rng, "model_id").withColumn("w", w)
              .withColumn("bin", F.least(F.lit(bins), F.floor((F.col("score") - F.col("_min"))
                                                             / F.col("w")).cast("int") + 1)))
    per = binned.groupBy("model_id", "group", "bin", "_min", "w").agg(F.sum("c").alias("count"))
    n_group = Window.partitionBy("model_id", "group")
    return per.select(
        "model_id", "group", "bin",
        (F.col("_min") + (F.col("bin") - 1) * F.col("w")).alias("lo"),
        (F.col("_min") + F.col("bin") * F.col("w")).alias("hi"),
        F.col("count").cast("long").alias("count"),
        (F.col("count") / (F.sum("count").over(n_group) * F.col("w"))).alias("density"))


def cumulative_histogram(scored: DataFrame, step: int = 100, bins: int = 30) -> DataFrame:
    """Bin counts among each model's first k rows in row_id order, for k = step,
    2 step, ... and the model's row count; bins of width 1/bins on [0, 1].

    Row positions and the running sums over checkpoints both come from
    ``prefix_sums``, so a model with most of the rows is still spread over
    many tasks.
    """
    kept = scored.filter(F.col("score").isNotNull()).select("model_id", "row_id", "score")
    pos = dense_positions(kept, ["model_id"], "row_id")
    binned = pos.select("model_id", F.ceil(F.col("position") / step).cast("long").alias("block"),
                        F.least(F.lit(bins), F.floor(F.col("score") * bins).cast("int") + 1)
                        .alias("bin"))
    blocks = binned.groupBy("model_id", "block", "bin").agg(F.count("*").alias("c"))
    sizes = kept.groupBy("model_id").agg(F.count("*").alias("n"))
    last_block = F.ceil(F.col("n") / step).cast("long")
    first = blocks.groupBy("model_id", "bin").agg(F.min("block").alias("_first"))
    dense = (first.join(sizes, "model_id")
             .select("model_id", "bin", "n",
                     F.explode(F.sequence(F.col("_first"), last_block)).alias("block")))
    filled = (dense.join(blocks, ["model_id", "bin", "block"], "left")
              .withColumn("c", F.coalesce(F.col("c"), F.lit(0)).cast("long")))
    cum = prefix_sums(filled, ["model_id", "bin"], "block", ["c"])
    k = F.least(F.col("block") * step, F.col("n")).cast("long")
    return cum.select("model_id", k.alias("k"), "bin", F.col("cum_c").alias("count"),
                      (F.col("cum_c") / (k / float(bins))).alias("density"))
