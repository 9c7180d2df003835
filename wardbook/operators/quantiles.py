"""Exact quantiles per group without gathering a group into one task.

Spark's exact ``percentile`` merges every distinct value of a group in a single
task, which fails when one group holds a large share of the rows. Here the
quantile is found by refinement instead:

1. one aggregation per group: row count and approximate bracket values around
   each requested quantile (``percentile_approx``, bounded memory);
2. one pass that, per group and quantile, counts the values below the bracket
   and counts each distinct value inside it (map-side combined, so ties and hot
   groups cost nothing extra);
3. the target ranks are read off running counts over the bracketed values.

Groups small enough to sort in one task (``SMALL_GROUP_LIMIT``) skip the
refinement and use Spark's exact ``percentile`` directly.

A bracket that does not provably contain its target ranks (the sketch missed)
is redone over the whole group, so the result is always exact. The value is the
linear interpolation ``x[i] + (x[i+1] - x[i]) * f`` at position ``(n - 1) * p``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.operators.joins import lookup as saved_lookup
from wardbook.session import saved


def _targets(vals: DataFrame, probs: list[float], accuracy: int) -> DataFrame:
    """Per (group, quantile index j): n, target ranks i and i2, position, and bracket."""
    slack = 3.0 / accuracy
    brackets = []
    for p in probs:
        brackets += [max(0.0, p - slack), min(1.0, p + slack)]
    stats = vals.groupBy("g").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", brackets, accuracy).alias("br"),
        F.min("v").alias("vmin"), F.max("v").alias("vmax"),
    )
    rows = stats.select(
        "g", "n", "vmin", "vmax",
        F.posexplode(F.array(*[F.struct(F.col("br")[2 * j].alias("lo"), F.col("br")[2 * j + 1].alias("hi"))
                               for j in range(len(probs))])).alias("j", "b"),
    ).select("g", "n", "j", "vmin", "vmax", F.col("b.lo").alias("lo"), F.col("b.hi").alias("hi"))
    pos = F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("j") + 1) * (F.col("n") - 1)
    rows = rows.withColumns({"pos": pos, "i": F.floor(pos).cast("long")})
    return rows.withColumn("i2", F.least(F.col("i") + 1, F.col("n") - 1))


def _bracket_counts(vals: DataFrame, bounds: DataFrame) -> DataFrame:
    """Per (g, j): one row with ``bv`` NULL counting values below the bracket, and one
    row per distinct value inside it with its count."""
    lookup = saved_lookup(bounds.select(
        F.col("g").alias("t_g"), F.col("j").alias("t_j"), F.col("lo").alias("t_lo"), F.col("hi").alias("t_hi")))
    tagged = vals.join(lookup, F.col("g").eqNullSafe(F.col("t_g")) & (F.col("v") <= F.col("t_hi")))
    return tagged.groupBy(
        F.col("t_g").alias("g"), F.col("t_j").alias("j"),
        F.when(F.col("v") >= F.col("t_lo"), F.col("v")).alias("bv"),
    ).agg(F.count(F.lit(1)).alias("c"))


def _pick(counts: DataFrame, bounds: DataFrame) -> DataFrame:
    """(g, j, pos, i, n, x0, x1, ok) from bracket counts; ``ok`` is false when the
    bracket does not hold both target ranks."""
    same = F.col("g").eqNullSafe(F.col("k_g")) & (F.col("j") == F.col("k_j"))
    below = counts.where(F.col("bv").isNull()).select(F.col("g").alias("k_g"), F.col("j").alias("k_j"),
                                                      F.col("c").alias("below"))
    inside = counts.where(F.col("bv").isNotNull())
    b = bounds.join(below, same, "left").drop("k_g", "k_j").withColumn("below", F.coalesce("below", F.lit(0)))
    w = Window.partitionBy("g", "j").orderBy("bv").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = inside.withColumn("upto", F.sum("c").over(w)).select(
        F.col("g").alias("k_g"), F.col("j").alias("k_j"), "bv", "c", "upto")
    joined = b.join(ranked, same, "left")
    start = F.col("below") + F.col("upto") - F.col("c")
    end = F.col("below") + F.col("upto")

    def covers(k):
        return (start <= F.col(k)) & (F.col(k) < end)

    return joined.groupBy("g", "j", "pos", "i", "i2", "n", "below").agg(
        F.max(F.when(covers("i"), F.col("bv"))).alias("x0"),
        F.max(F.when(covers("i2"), F.col("bv"))).alias("x1"),
        F.max(end).alias("_reach"),
    ).withColumn("ok", (F.col("below") <= F.col("i")) & (F.coalesce("_reach", F.col("below")) >= F.col("i2") + 1)
                 ).drop("_reach")


# Groups with at most this many values use Spark's exact ``percentile``, which keeps
# one group's values in one task; larger groups are refined from brackets.
SMALL_GROUP_LIMIT = 100_000


def exact_quantiles(df: DataFrame, group: str, value: str, probs: list[float],
                    names: list[str], accuracy: int = 10000,
                    small_group_limit: int = SMALL_GROUP_LIMIT) -> DataFrame:
    """Per ``group`` (NULL is a group): ``n`` and one double column per prob in ``names``.
    Rows with a NULL ``value`` are ignored; groups without values are absent."""
    vals = df.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    targets = saved(_targets(vals, probs, accuracy), "quantile-targets")
    sizes = targets.select(F.col("g").alias("s_g"), "n").distinct()
    small = sizes.where(F.col("n") <= small_group_limit).select("s_g")
    small_vals = vals.join(saved_lookup(small), F.col("g").eqNullSafe(F.col("s_g")))
    small_q = small_vals.groupBy("g").agg(F.count(F.lit(1)).alias("n"),
                                          F.percentile("v", F.array(*[F.lit(float(p)) for p in probs])).alias("q"))
    out = small_q.select(F.col("g").alias(group), "n", *[F.col("q")[j].alias(nm) for j, nm in enumerate(names)])
    large = targets.where(F.col("n") > small_group_limit)
    if large.limit(1).count() == 0:
        return out
    return out.unionByName(_refined(vals, large, probs, names, group))


def _refined(vals: DataFrame, targets: DataFrame, probs: list[float], names: list[str], group: str) -> DataFrame:
    """Exact quantiles of the groups in ``targets`` by bracket refinement."""
    bounds = targets.select("g", "j", "n", "pos", "i", "i2", "lo", "hi")
    picked = saved(_pick(_bracket_counts(vals, bounds), bounds), "quantiles")
    missed = picked.where(~F.col("ok")).select("g", "j")
    if missed.limit(1).count() > 0:
        # The sketch missed some brackets: redo those over their whole group.
        m = missed.select(F.col("g").alias("m_g"), F.col("j").alias("m_j"))
        wide = targets.join(m, F.col("g").eqNullSafe(F.col("m_g")) & (F.col("j") == F.col("m_j"))).select(
            "g", "j", "n", "pos", "i", "i2", F.col("vmin").alias("lo"), F.col("vmax").alias("hi"))
        redone = _pick(_bracket_counts(vals, wide), wide)
        picked = picked.where("ok").unionByName(redone)
    q = F.col("x0") + (F.col("x1") - F.col("x0")) * (F.col("pos") - F.col("i"))
    wide_out = picked.groupBy("g", "n").pivot("j", list(range(len(probs)))).agg(F.first(q))
    return wide_out.select(F.col("g").alias(group), "n", *[F.col(str(j)).alias(nm) for j, nm in enumerate(names)])
