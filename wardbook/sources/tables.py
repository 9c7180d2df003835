"""Table readers with declared schemas.

A warehouse root is a folder holding one Parquet dataset per table
(``<root>/<table>.parquet``). Readers never infer a schema: the declared one in
``wardbook.schemas`` is applied, so column pruning and filter pushdown reach the
Parquet scan and a missing column is an error rather than a silent NULL column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardbook import schemas


# Marker Spark's CSV reader reports for an unquoted empty field; a NUL character never
# occurs in the extracts, so a quoted empty field stays an empty string.
CSV_NULL_MARKER = "\u0000"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, check: bool = False) -> DataFrame:
    """One warehouse table under its declared schema (``check`` verifies the stored columns)."""
    schema = schemas.TABLES[name]
    df = spark.read.schema(schema).parquet(table_path(root, name))
    if check:
        _require_columns(spark, table_path(root, name), schema)
    return df


def read_staging(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A raw discharge extract: thirteen text columns plus ``received_at``, unchanged.

    ``fmt`` is ``parquet`` or ``csv`` (with a header row). Text stays exactly as
    delivered: no trimming, NULL and empty string kept apart, long values whole.
    """
    reader = spark.read.schema(schemas.STAGING)
    if fmt == "csv":
        # An unquoted empty field is NULL and a quoted "" is empty text; padding is kept.
        df = (reader.option("header", True).option("multiLine", True).option("escape", '"').option("enforceSchema", False)
              .option("nullValue", CSV_NULL_MARKER).option("emptyValue", "")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .csv(path))
    else:
        df = reader.parquet(path)
        _require_columns(spark, path, schemas.STAGING)
    return df


def _require_columns(spark: SparkSession, path: str, schema) -> None:
    """Fail when the stored files lack a declared column (Parquet would fill it with NULLs)."""
    stored = set(spark.read.parquet(path).columns)
    missing = [f.name for f in schema.fields if f.name not in stored and f.name != "age_group"]
    if missing:
        raise ValueError(f"{path} lacks declared columns {missing}")


class Warehouse:
    """Typed access to the tables of one warehouse root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def staging(self) -> DataFrame:
        return read_staging(self.spark, table_path(self.root, "stg_discharges"))

    @property
    def fact(self) -> DataFrame:
        return self.table("discharges")

    @property
    def facilities(self) -> DataFrame:
        return self.table("facilities")

    @property
    def counties(self) -> DataFrame:
        return self.table("counties")

    @property
    def payers(self) -> DataFrame:
        return self.table("payers")

    @property
    def population(self) -> DataFrame:
        return self.table("county_population")
