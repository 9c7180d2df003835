"""Table maintenance on immutable DataFrames: insert-if-absent, keyed upsert,
conditional update, additive schema change and audit columns.

Each returns the table's next state; callers write it as a new snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def insert_missing(target: DataFrame, rows: DataFrame, unique_keys: list[str]) -> DataFrame:
    """Add the ``rows`` that collide with no existing row on any of the ``unique_keys``
    (each compared ignoring case and accents when it is text); existing rows win and
    are never changed. Of incoming rows that collide with each other the smallest is added."""
    from wardbook.functions.text import ci

    candidates = rows
    for key in unique_keys:
        is_text = dict(target.dtypes)[key] == "string"
        existing = target.select(F.col(key).alias("__k")).where(F.col("__k").isNotNull()).distinct()
        cond = (ci(F.col(key)) == ci(F.col("__k"))) if is_text else (F.col(key) == F.col("__k"))
        candidates = candidates.join(existing, cond, "left_anti")
        same = ci(F.col(key)) if is_text else F.col(key)
        kept = first_per_key(candidates.where(F.col(key).isNotNull()), [same], list(rows.columns))
        candidates = kept.unionByName(candidates.where(F.col(key).isNull()))
    return target.unionByName(candidates.select(*target.columns))


def upsert(target: DataFrame, rows: DataFrame, key: str, update_cols: list[str], order_by: list | None = None) -> DataFrame:
    """Keyed upsert: new keys are inserted whole; for existing keys only ``update_cols``
    take the incoming values. Text keys compare ignoring case and accents. Of several incoming
    rows with one key the first in ``order_by`` counts; without it there must be one per key."""
    from wardbook.functions.text import ci

    same = ci if dict(target.dtypes)[key] == "string" else F.col
    if order_by:
        rows = first_per_key(rows, [same(key)], order_by)
    incoming = rows.select(*[F.col(c).alias(f"__new_{c}") for c in rows.columns])
    joined = target.join(incoming, same(key) == same(f"__new_{key}"), "full_outer")
    matched = F.col(key).isNotNull() & F.col(f"__new_{key}").isNotNull()
    is_new = F.col(key).isNull()
    out = []
    for c in target.columns:
        new_c = f"__new_{c}"
        has_new = new_c in joined.columns
        if c in update_cols and has_new:
            out.append(F.when(matched | is_new, F.col(new_c)).otherwise(F.col(c)).alias(c))
        elif has_new:
            out.append(F.when(is_new, F.col(new_c)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def update_where(df: DataFrame, condition: Column, assignments: dict, stamp: Column | None = None,
                 stamp_col: str = "updated_at") -> DataFrame:
    """Conditional update of the named columns; rows it touches get ``stamp`` in ``stamp_col``."""
    cond = F.coalesce(condition, F.lit(False))
    cols = {c: F.when(cond, v).otherwise(F.col(c)) for c, v in assignments.items()}
    if stamp is not None and stamp_col in df.columns:
        cols[stamp_col] = F.when(cond, stamp).otherwise(F.col(stamp_col))
    return df.withColumns(cols)


def add_column_if_missing(df: DataFrame, name: str, dtype: T.DataType, after: str | None = None) -> DataFrame:
    """Idempotently add a nullable column, placed after ``after`` (or last)."""
    if name in df.columns:
        return df
    cols = [F.col(c) for c in df.columns]
    pos = df.columns.index(after) + 1 if after in df.columns else len(cols)
    cols.insert(pos, F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def with_audit_columns(df: DataFrame, now=None) -> DataFrame:
    """``created_at`` set on insert (``now`` or the current time); ``updated_at`` NULL."""
    stamp = F.lit(now) if now is not None else F.current_timestamp()
    return df.withColumns({"created_at": stamp.cast("timestamp"), "updated_at": F.lit(None).cast("timestamp")})


def first_per_key(df: DataFrame, keys: list[str], order_by: list) -> DataFrame:
    """One row per key, the first in ``order_by``; for dimension-sized inputs."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")
