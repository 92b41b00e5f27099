"""Duration outliers per (state, location), by a two-sided spread about the median.

For each group G of transitions:

* median: the exact median duration (mean of the middle two for an even count);
* sides: low holds durations <= median, high those > median;
* spread of a side: the mean absolute deviation of its durations about the
  side's own mean (a mean deviation about the mean, not the median absolute
  deviation; it trims hard, about half of an evenly spread sample);
* score: abs(duration - median) / spread; 0/0 is 0 and x/0 is +infinity;
* a row is an inlier when its score is at most the threshold, or when its
  side has no spread at all.

Everything is computed from a table of counts per (G, duration), which is
small for whole-minute durations however many transitions there are. The
keep test is done in exact integer arithmetic: with n rows and sum S on a
side, D = sum |n x - S| and spread = D / n^2, so the row is kept when D = 0
or |2x - 2 median| n^2 <= 2 threshold D, both sides being integers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sojourn.functions.lineage import stored
from sojourn.spec import DEFAULT_SPEC, FlowSpec

GROUP = ["state", "location"]
DEC = "decimal(38,0)"


def duration_counts(trans: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """Rows per group and distinct duration; rows with a NULL group key are left out."""
    keyed = trans
    for c in group:
        keyed = keyed.where(F.col(c).isNotNull())
    return keyed.groupBy(*group, "duration").agg(F.count(F.lit(1)).alias("_c"))


def group_medians(counts: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """Per group: n and twice the exact median (an integer), and the median itself."""
    w = Window.partitionBy(*group).orderBy("duration").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("_cum", F.sum("_c").over(w)).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy(*group))
    )
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    med = cum.groupBy(*group).agg(
        F.first("_n").alias("n"),
        F.min(F.when(F.col("_cum") >= lo, F.col("duration"))).alias("_lo_val"),
        F.min(F.when(F.col("_cum") >= hi, F.col("duration"))).alias("_hi_val"),
    )
    return med.select(
        *group,
        "n",
        (F.col("_lo_val") + F.col("_hi_val")).alias("twice_median"),
        ((F.col("_lo_val") + F.col("_hi_val")) / 2.0).alias("median"),
    )


def side_stats(counts: DataFrame, medians: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """Per group and non-empty side: n, side_mean, spread and the exact deviation sum D."""
    sided = counts.join(medians.select(*group, "twice_median"), group).withColumn(
        "side", F.when(F.col("duration") * 2 <= F.col("twice_median"), "low").otherwise("high")
    )
    w = Window.partitionBy(*group, "side")
    sided = sided.withColumn("_ns", F.sum("_c").over(w)).withColumn(
        "_s", F.sum(F.col("_c") * F.col("duration")).over(w)
    )
    dev = F.col("_c").cast(DEC) * F.abs(F.col("_ns").cast(DEC) * F.col("duration").cast(DEC) - F.col("_s").cast(DEC))
    stats = sided.groupBy(*group, "side").agg(
        F.first("_ns").alias("n"), F.first("_s").alias("_sum"), F.sum(dev).alias("_dev")
    )
    return stats.select(
        *group,
        "side",
        "n",
        (F.col("_sum") / F.col("n")).alias("side_mean"),
        (F.col("_dev").cast("double") / (F.col("n").cast("double") * F.col("n").cast("double"))).alias("spread"),
        F.col("_dev").alias("_dev"),
    )


def duration_flags(trans: DataFrame, spec: FlowSpec = DEFAULT_SPEC, group: list[str] = GROUP) -> DataFrame:
    """Per group and distinct duration: median, spread, score and whether it is kept."""
    counts = duration_counts(trans, group)
    medians = group_medians(counts, group)
    sides = side_stats(counts, medians, group)
    flagged = (
        counts.join(medians.select(*group, "twice_median", "median"), group)
        .withColumn("side", F.when(F.col("duration") * 2 <= F.col("twice_median"), "low").otherwise("high"))
        .join(sides.select(*group, "side", F.col("n").alias("_ns"), "spread", "_dev"), [*group, "side"])
    )
    gap2 = F.abs(F.col("duration") * 2 - F.col("twice_median")).cast(DEC)
    n2 = F.col("_ns").cast(DEC) * F.col("_ns").cast(DEC)
    keep = (F.col("_dev") == 0) | (gap2 * n2 <= F.lit(2 * spec.outlier_threshold).cast(DEC) * F.col("_dev"))
    diff = F.abs(F.col("duration") - F.col("median"))
    score = (
        F.when(F.col("spread") > 0, diff / F.col("spread"))
        .when(diff == 0, F.lit(0.0))
        .otherwise(F.lit(float("inf")))
    )
    return flagged.select(*group, "duration", "median", "spread", score.alias("score"), keep.alias("keep"))


def outlier_scores(trans: DataFrame, spec: FlowSpec = DEFAULT_SPEC, group: list[str] = GROUP) -> DataFrame:
    """Every transition with a non-NULL group key, with its group median, side spread and score."""
    flags = duration_flags(trans, spec, group).drop("keep")
    return trans.join(flags, [*group, "duration"], "inner")


def outlier_inliers(trans: DataFrame, spec: FlowSpec = DEFAULT_SPEC, group: list[str] = GROUP) -> DataFrame:
    """The transitions kept by the spread test, duplicates kept, in the input's columns.

    The durations to keep are stored first, so that Spark knows how few they are when it joins them.
    """
    flags = stored(duration_flags(trans, spec, group).where("keep").select(*group, "duration"), "kept-durations")
    return trans.join(flags, [*group, "duration"], "left_semi")


def case_state_totals(inliers: DataFrame, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Inlier minutes summed per case, predictors and state (NULL predictors kept as values)."""
    keys = ["case_id", *spec.predictors, "state"]
    return inliers.groupBy(*keys).agg(F.sum("duration").cast("long").alias("duration"))
