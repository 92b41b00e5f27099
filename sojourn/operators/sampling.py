"""Segments, bootstrap draws and hold-out splits with exact, repeatable sizes.

Spark's `sample` gives approximate sizes that depend on partitioning, so the
draws here come from a seeded hash instead (see `seeded_hash`). Ranking a
group's rows in hash order would put a large group on one task; instead rows
are ranked within buckets taken from the hash's top bits and shifted by the
sizes of the group's earlier buckets, which gives the same numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sojourn.functions.lineage import stored
from sojourn.functions.scalar import HASH_BITS, seeded_hash
from sojourn.spec import DEFAULT_SPEC, FlowSpec

BUCKET_BITS = 10


def segment_rows(transitions: DataFrame, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per transition and predictor: pred_var, pred_val plus the transition columns.

    NULL predictor values form no segment. Values are compared exactly, so
    values differing only in case or blanks are separate segments.
    """
    ids = [c for c in transitions.columns if c not in spec.predictors]
    named = transitions.withColumns({p: F.col(p).cast("string") for p in spec.predictors})
    long = named.unpivot(ids, list(spec.predictors), "pred_var", "pred_val")
    return long.where(F.col("pred_val").isNotNull())


def drawn_rows(transitions: DataFrame, draws: DataFrame, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """The transitions of drawn cases: their draw's columns but the case, then state, next_state and duration.

    Transitions meet the draws of their case once, whatever the number of
    predictors, instead of being copied for each of them; a draw takes those in its segment.
    Cases are compared by a hash first, as ids that begin alike take long to sort.
    """
    same = F.lit(False)
    for p in spec.predictors:
        same = same | ((F.col("pred_var") == p) & (F.col("pred_val") == F.col(p).cast("string")))
    cases = draws.withColumnRenamed("case_id", "_drawn")
    same_case = (F.xxhash64("case_id") == F.xxhash64("_drawn")) & (F.col("case_id") == F.col("_drawn"))
    return transitions.join(cases, same_case & same).select(
        *[c for c in draws.columns if c != "case_id"], "state", "next_state", "duration"
    )


def hash_positions(df: DataFrame, group: list[str], hash_col: str, ties: list[str]) -> DataFrame:
    """Add `position` (0-based rank by hash_col, then ties, within `group`) and `group_size`.

    The buckets' sizes are stored before the rows are ranked, so that Spark knows how small they are when it joins them.
    Buckets come first in the sort order, as they are compared faster than names that begin alike.
    """
    b = stored(df.withColumn("_bucket", F.shiftright(F.col(hash_col), HASH_BITS - BUCKET_BITS)), "hashed-rows")
    sizes = b.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_bucket_size"))
    wo = Window.partitionBy(*group).orderBy("_bucket")
    offsets = stored(sizes.select(
        *group,
        "_bucket",
        F.coalesce(F.sum("_bucket_size").over(wo.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "_offset"
        ),
        F.sum("_bucket_size").over(Window.partitionBy(*group)).alias("group_size"),
    ), "bucket-sizes")
    w = Window.partitionBy("_bucket", *group).orderBy(hash_col, *ties)
    ranked = b.withColumn("_local", F.row_number().over(w) - 1)
    return ranked.join(offsets, ["_bucket", *group]).withColumn(
        "position", (F.col("_local") + F.col("_offset")).cast("long")
    ).drop("_bucket", "_local", "_offset")


def draw_count(n: F.Column, fraction: str) -> F.Column:
    """round-half-even(fraction x n), computed in exact decimal arithmetic."""
    return F.bround(n.cast("decimal(38,0)") * F.lit(fraction).cast("decimal(10,6)"), 0).cast("long")


def numbered_cases(segment_cases: DataFrame, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """The cases numbered within their segment in hash order: pred_var, pred_val, case_id, position, group_size; stored."""
    hashed = segment_cases.withColumn("_h", seeded_hash(spec.seed, "pred_var", "pred_val", "case_id"))
    return stored(hash_positions(hashed, ["pred_var", "pred_val"], "_h", ["case_id"]).drop("_h"), "numbered-cases")


def segment_draws(numbered: DataFrame, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Per segment, its number of cases and how many of them a replicate draws: n_cases, n_draws."""
    return numbered.where("position = 0").select("pred_var", "pred_val", F.col("group_size").alias("n_cases")).withColumn(
        "n_draws", draw_count(F.col("n_cases"), spec.sample_fraction)
    )


def case_weights(segment_cases: DataFrame, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """How often each case is drawn with replacement: pred_var, pred_val, case_id, weights (one number per replicate)."""
    return numbered_weights(numbered_cases(segment_cases, spec), spec)


def numbered_weights(numbered: DataFrame, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """The `case_weights` of `numbered_cases`.

    See `bootstrap_cases`. Cases that no replicate draws are left out. One row per case, instead
    of one per case and replicate, is what has to meet the case's transitions.
    """
    seg = ["pred_var", "pred_val"]
    slots = numbered.where(F.col("position") < draw_count(F.col("group_size"), spec.sample_fraction)).select(
        *seg, F.col("position").alias("_slot"), "group_size",
        F.explode(F.sequence(F.lit(0), F.lit(spec.n_replicates - 1))).alias("replicate"),
    )
    times = [F.count(F.when(F.col("replicate") == r, True)) for r in range(spec.n_replicates)]
    picks = slots.withColumn(
        "_pick", F.pmod(seeded_hash(spec.seed, "pred_var", "pred_val", "replicate", "_slot"), F.col("group_size"))
    ).repartition("_pick", *seg).groupBy("_pick", *seg).agg(F.array(*times).alias("weights"))
    return picks.join(
        numbered.select(*seg, F.col("position").alias("_pick"), "case_id"), ["_pick", *seg], "inner"
    ).select(*seg, "case_id", "weights")


def bootstrap_cases(segment_cases: DataFrame, spec: FlowSpec = DEFAULT_SPEC,
                    replace: bool = True) -> DataFrame:
    """Draw, per segment and replicate, round-half-even(fraction x n) of its n cases.

    With replacement each draw slot j of replicate r picks case number
    hash(pred_var, pred_val, r, j) mod n; the cases numbered below the draw
    count serve as the slots, so no array of draws is ever built. Picks are counted where
    they meet the numbered cases, so they are shuffled once. Without
    replacement a replicate takes the cases with the lowest hash(case, r).
    Output: pred_var, pred_val, replicate, case_id, weight (times drawn).
    """
    seg = ["pred_var", "pred_val"]
    if not replace:
        reps = F.explode(F.sequence(F.lit(0), F.lit(spec.n_replicates - 1))).alias("replicate")
        per_rep = segment_cases.select(*seg, "case_id", reps).withColumn(
            "_h", seeded_hash(spec.seed, "pred_var", "pred_val", "case_id", "replicate")
        )
        ranked = hash_positions(per_rep, [*seg, "replicate"], "_h", ["case_id"])
        return ranked.where(F.col("position") < draw_count(F.col("group_size"), spec.sample_fraction)).select(
            *seg, F.col("replicate").cast("int"), "case_id", F.lit(1).cast("long").alias("weight")
        )
    drawn = case_weights(segment_cases, spec).select(*seg, F.posexplode("weights").alias("replicate", "weight"), "case_id")
    return drawn.where("weight > 0").select(*seg, "replicate", "case_id", "weight")


def holdout_split(rows: DataFrame, group: str, row_key: list[str], spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Add split ('test'/'train') and fold: exactly ceil(test_fraction x n) test rows per group.

    Rows are ordered by a seeded hash of row_key (ties by row_key); the first
    rows are test rows and the others get folds 0..n_folds-1 in turn, so fold
    sizes differ by at most one.
    """
    hashed = rows.withColumn("_h", seeded_hash(spec.seed, *row_key))
    ranked = hash_positions(hashed, [group], "_h", row_key).drop("_h")
    frac = F.lit(spec.test_fraction).cast("decimal(10,6)")
    n_test = F.ceil(F.col("group_size").cast("decimal(38,0)") * frac).cast("long")
    is_test = F.col("position") < n_test
    return ranked.withColumn("split", F.when(is_test, "test").otherwise("train")).withColumn(
        "fold", F.when(is_test, F.lit(None)).otherwise(F.pmod(F.col("position") - n_test, F.lit(spec.n_folds))).cast(
            "int"
        )
    ).drop("position", "group_size")
