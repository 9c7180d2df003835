"""Learned views: length-of-stay prediction and diagnosis cost segments.

The stay model blends segment medians: everyone, diagnosis, diagnosis with age group,
diagnosis with age group and payer. A thin segment stays close to the one around it, a
large one follows its own median, and none is left out. Medians
minimise absolute error, they are computed with ``percentile_approx`` per
segment (one aggregation each, bounded memory per group), and scoring joins
the small tables to the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.operators.joins import lookup as saved_lookup
from wardbook.plans.analysis import diagnosis_measures, with_means

FEATURES = ["primary_diagnosis", "age_group", "gender", "payer", "facility_id", "admission_month"]

# Segments tried from most to least specific.
SEGMENT_LEVELS = [
    ["primary_diagnosis", "age_group", "payer"],
    ["primary_diagnosis", "age_group"],
    ["primary_diagnosis"],
    [],
]
PARENT_ROWS = 20  # rows that a segment's parent counts for; the best of 5 to 100 on held-out training rows


def stay_features(fact: DataFrame) -> DataFrame:
    return fact.select("discharge_id", "length_of_stay", "primary_diagnosis", "age_group", "gender", "payer",
                       "facility_id", F.month("admission_date").alias("admission_month"))


def holdout_flag(fact: DataFrame) -> F.Column:
    """Rows kept out of training for evaluation: ids that are multiples of 5."""
    return (F.col("discharge_id") % 5) == 0


def fit_stay_medians(train: DataFrame, accuracy: int = 10000) -> list[DataFrame]:
    """One table per segment level: (level keys..., n, median) over its training rows."""
    tables = []
    for i, keys in enumerate(SEGMENT_LEVELS):
        tables.append(train.groupBy(*keys).agg(
            F.count(F.lit(1)).alias(f"n{i}"),
            F.percentile_approx(F.col("length_of_stay").cast("double"), 0.5, accuracy).alias(f"m{i}")))
    return tables


def predict_stays(rows: DataFrame, model: list[DataFrame]) -> DataFrame:
    """``rows`` with ``predicted_los``: from the overall median down, each segment's median
    blended with the estimate of the segment around it."""
    out = rows
    for i, (keys, table) in reversed(list(enumerate(zip(SEGMENT_LEVELS, model)))):
        if keys:
            t = saved_lookup(table.select(*[F.col(k).alias(f"_{i}_{k}") for k in keys], f"n{i}", f"m{i}"))
            same = [F.col(k).eqNullSafe(F.col(f"_{i}_{k}")) for k in keys]
            out = out.join(t, same, "left").drop(*[f"_{i}_{k}" for k in keys])
            blend = (F.col(f"n{i}") * F.col(f"m{i}") + PARENT_ROWS * F.col("predicted_los")) / (F.col(f"n{i}") + PARENT_ROWS)
            predicted = F.coalesce(blend, "predicted_los")
        else:
            out = out.crossJoin(F.broadcast(table))  # one row: the overall median
            predicted = F.coalesce(f"m{i}", F.lit(0.0))
        out = out.withColumn("predicted_los", predicted).drop(f"n{i}", f"m{i}")
    return out


def predict_length_of_stay(fact: DataFrame) -> DataFrame:
    """Predicted stay for every fact row, trained on labelled non-holdout rows."""
    feats = stay_features(fact)
    labelled = feats.where(F.col("length_of_stay").isNotNull() & (F.col("length_of_stay") >= 0))
    model = fit_stay_medians(labelled.where(~holdout_flag(labelled)))
    return predict_stays(feats, model).select("discharge_id", "predicted_los")


def holdout_errors(fact: DataFrame, predictions: DataFrame) -> DataFrame:
    """Mean absolute error on the holdout of the model and of the per-diagnosis mean
    baseline (overall training mean for unseen diagnoses)."""
    feats = stay_features(fact)
    labelled = feats.where(F.col("length_of_stay").isNotNull() & (F.col("length_of_stay") >= 0))
    train = labelled.where(~holdout_flag(labelled))
    test = labelled.where(holdout_flag(labelled))
    dx = train.groupBy("primary_diagnosis").agg(F.avg("length_of_stay").alias("_dx_mean"))
    overall = train.agg(F.avg("length_of_stay").alias("_all_mean"))
    scored = (test.join(predictions, "discharge_id")
              .join(saved_lookup(dx), test["primary_diagnosis"].eqNullSafe(dx["primary_diagnosis"]), "left")
              .crossJoin(F.broadcast(overall)))  # one row
    return scored.agg(
        F.avg(F.abs(F.col("predicted_los") - F.col("length_of_stay"))).alias("model_mae"),
        F.avg(F.abs(F.coalesce("_dx_mean", "_all_mean") - F.col("length_of_stay"))).alias("baseline_mae"),
        F.count(F.lit(1)).alias("holdout_rows"),
    )


def segment_diagnoses_by_cost(fact: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster diagnoses on standardised mean charges, mean stay and log volume with
    k-means; segment 0 is the cheapest (by its centre's mean charges)."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    per = with_means(diagnosis_measures(fact.where(F.col("primary_diagnosis").isNotNull()))).where(
        F.col("avg_charges").isNotNull() & F.col("avg_los").isNotNull())
    feats = per.withColumn("log_admissions", F.log1p("admissions"))
    vec = VectorAssembler(inputCols=["avg_charges", "avg_los", "log_admissions"], outputCol="raw").transform(feats)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    assigned = model.transform(scaled)
    order = assigned.groupBy("cluster").agg(F.avg("avg_charges").alias("_c"))
    from pyspark.sql import Window
    order = order.withColumn("segment", (F.row_number().over(Window.orderBy("_c", "cluster")) - 1).cast("int"))
    return assigned.join(F.broadcast(order.select("cluster", "segment")), "cluster").select(  # k rows
        "primary_diagnosis", "admissions", "avg_charges", "avg_los", "segment")
