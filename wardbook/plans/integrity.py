"""The warehouse's declared integrity rules, run as validation jobs.

Parquet enforces neither NOT NULL, lengths, keys nor references, so each rule is
a counting aggregation that reports violations instead of rejecting rows. Text
keys compare ignoring case and accents, as the warehouse has always done.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.text import ci
from wardbook.operators.joins import lookup as saved_lookup

# Declared column rules per table.
NOT_NULL = {
    "counties": ["county_code", "county_name", "created_at"],
    "facilities": ["facility_id", "facility_name", "county_code", "created_at"],
    "payers": ["payer_code", "display_name", "created_at"],
    "discharges": ["discharge_id", "facility_id", "created_at"],
}
MAX_LENGTH = {
    "counties": {"county_code": 10, "county_name": 100},
    "facilities": {"facility_code": 32, "facility_name": 255, "county_code": 10},
    "payers": {"payer_code": 40, "display_name": 80},
    "discharges": {"age_group": 20, "gender": 10, "race_ethnicity": 50, "primary_diagnosis": 255,
                   "payer": 40, "source_row_id": 64},
}
# Unsigned ranges (inclusive); None means unbounded above.
RANGES = {
    "discharges": {"length_of_stay": (0, 65535), "age": (0, 255), "facility_id": (0, 4294967295),
                   "discharge_id": (0, None)},
    "facilities": {"facility_id": (0, 4294967295)},
}

TABLE_ORDER = ["counties", "facilities", "payers", "discharges"]


def _stack(wide: DataFrame, labels: list[tuple[str, str]]) -> DataFrame:
    """Turn one row of counters named ``c0..cn`` into (table_name, rule, violations) rows."""
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(t).alias("table_name"), F.lit(r).alias("rule"),
                 F.col(f"c{i}").cast("long").alias("violations"))
        for i, (t, r) in enumerate(labels)])))


def column_rules(table: str) -> dict[str, Column]:
    """The declared column rules of a table, each with the condition that breaks it."""
    rules = {f"not_null:{c}": F.col(c).isNull() for c in NOT_NULL.get(table, [])}
    rules |= {f"max_length:{c}": F.char_length(F.col(c)) > n for c, n in MAX_LENGTH.get(table, {}).items()}
    for c, (lo, hi) in RANGES.get(table, {}).items():
        rules[f"range:{c}"] = (F.col(c) < lo) if hi is None else (F.col(c) < lo) | (F.col(c) > hi)
    return rules


def check_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per declared NOT NULL, maximum-length and range rule of the given tables with its violations."""
    parts = []
    for name in [t for t in TABLE_ORDER if t in tables]:
        rules = column_rules(name)
        wide = tables[name].agg(*[F.count_if(bad).alias(f"c{i}") for i, bad in enumerate(rules.values())])
        parts.append(_stack(wide, [(name, rule) for rule in rules]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


UNIQUE_KEYS = [
    ("counties", "county_code"), ("counties", "county_name"),
    ("facilities", "facility_id"), ("facilities", "facility_name"),
    ("payers", "payer_code"), ("payers", "display_name"),
    ("discharges", "discharge_id"),
]


def _duplicates(df: DataFrame, table: str, column: str) -> DataFrame:
    key = ci(column) if dict(df.dtypes)[column] == "string" else F.col(column)
    counts = df.where(F.col(column).isNotNull()).groupBy(key.alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    shared = counts.where(F.col("_n") > 1)
    return shared.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations"),
        F.count(F.lit(1)).cast("long").alias("duplicate_values"),
    ).select(F.lit(table).alias("table_name"), F.lit(column).alias("key_column"), "violations", "duplicate_values")


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows sharing a primary-key or unique-name value, and how many values are shared."""
    out = None
    for table, column in UNIQUE_KEYS:
        part = _duplicates(tables[table], table, column)
        out = part if out is None else out.unionByName(part)
    return out


def _orphans(child_counts: DataFrame, parent_keys: DataFrame, text: bool, labels: tuple) -> DataFrame:
    """``child_counts``: (k, n) per distinct non-NULL child key; ``parent_keys``: (p)."""
    cond = (ci("k") == ci("p")) if text else (F.col("k") == F.col("p"))
    missing = child_counts.join(parent_keys, cond, "left_anti")
    if text:
        missing = missing.groupBy(ci("k").alias("k")).agg(F.sum("n").alias("n"))
    return missing.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations"),
        F.count(F.lit(1)).cast("long").alias("missing_keys"),
    ).select(*[F.lit(v).alias(k) for k, v in zip(("child_table", "child_column", "parent_table"), labels)],
             "violations", "missing_keys")


def check_foreign_keys(counties: DataFrame, facilities: DataFrame, payers: DataFrame,
                       fact: DataFrame, rows: str | None = None) -> DataFrame:
    """Orphan references: facility -> county, discharge -> facility, discharge payer -> payer.
    The fact is reduced to one row per distinct key before the anti join. Where it is already
    counted, ``rows`` names the column with the counts."""
    def keyed(df, col):
        n = F.sum(rows) if rows and df is fact else F.count(F.lit(1))
        return df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("k")).agg(n.alias("n"))

    fac_cty = _orphans(keyed(facilities, "county_code"), counties.select(F.col("county_code").alias("p")), True,
                       ("facilities", "county_code", "counties"))
    fact_fac = _orphans(keyed(fact, "facility_id"), facilities.select(F.col("facility_id").alias("p")), False,
                        ("discharges", "facility_id", "facilities"))
    fact_pay = _orphans(keyed(fact, "payer"), payers.select(F.col("payer_code").alias("p")), True,
                        ("discharges", "payer", "payers"))
    return fac_cty.unionByName(fact_fac).unionByName(fact_pay)


def value_rules() -> dict[str, Column]:
    """The fact's three CHECK rules, each with the condition that breaks it."""
    return {"chk_age_range": (F.col("age") < 0) | (F.col("age") > 120),
            "chk_los_nonneg": F.col("length_of_stay") < 0,
            "chk_charges_nonneg": F.col("total_charges") < 0}


def check_ranges(fact: DataFrame) -> DataFrame:
    """The fact's three CHECK rules; NULL passes; an empty fact gives zeros."""
    rules = value_rules()
    wide = fact.agg(*[F.count_if(bad).alias(f"c{i}") for i, bad in enumerate(rules.values())])
    return _stack(wide, [("discharges", rule) for rule in rules]).select("rule", "violations")


ROW_KEYS = {"counties": "county_code", "facilities": "facility_id", "payers": "payer_code", "discharges": "discharge_id"}
FOREIGN_KEYS = [("facilities", "county_code", "counties", "county_code"), ("discharges", "facility_id", "facilities", "facility_id"),
                ("discharges", "payer", "payers", "payer_code")]


def rule_breakers(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_key, rule): every row that the checks above count, once for each rule it breaks.

    ``row_key`` is the row's primary key as text. All rows that share a unique value break that rule.
    """
    def rows(table: str, df: DataFrame, rule) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), F.col(ROW_KEYS[table]).cast("string").alias("row_key"), rule.alias("rule"))

    def key(table: str, column: str) -> Column:
        return ci(column) if dict(tables[table].dtypes)[column] == "string" else F.col(column)

    parts = []
    for table in TABLE_ORDER:
        rules = column_rules(table) | (value_rules() if table == "discharges" else {})
        broken = F.array_compact(F.array(*[F.when(bad, F.lit(rule)) for rule, bad in rules.items()]))
        parts.append(rows(table, tables[table], F.explode(broken)))
    for table, column in UNIQUE_KEYS:
        values = tables[table].where(F.col(column).isNotNull()).groupBy(key(table, column).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
        keyed = tables[table].withColumn("_key", key(table, column))
        parts.append(rows(table, keyed.join(values.where("_n > 1"), F.col("_key") == F.col("_k"), "left_semi"), F.lit(f"unique:{column}")))
    for table, column, parent, target in FOREIGN_KEYS:
        # Few distinct keys meet the parent; only those it lacks go back to the rows.
        used = tables[table].select(F.col(column).alias("_k")).where("_k IS NOT NULL").distinct()
        known = tables[parent].select(key(parent, target).alias("_p"))
        lost = used.join(known, (ci("_k") if dict(used.dtypes)["_k"] == "string" else F.col("_k")) == F.col("_p"), "left_anti")
        parts.append(rows(table, tables[table].join(lost, F.col(column) == F.col("_k"), "left_semi"), F.lit(f"foreign_key:{column}")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def with_broken_rules(fact: DataFrame, breakers: DataFrame) -> DataFrame:
    """``fact`` plus ``broken_rules``, the rules each row breaks; NULL for rows that keep them all."""
    broken = breakers.where("table_name = 'discharges'").groupBy(F.col("row_key").cast("long").alias("_id")).agg(
        F.sort_array(F.collect_set("rule")).alias("broken_rules"))
    return fact.join(broken, F.col("discharge_id").eqNullSafe(F.col("_id")), "left").drop("_id")


def default_recode(counties: DataFrame) -> DataFrame:
    """Mapping (old_code, new_code): 'K' + digits becomes 'K' + digits zero-padded to three."""
    digits = F.regexp_extract("county_code", r"^K([0-9]+)$", 1)
    padded = F.when(F.length(digits) < 3, F.lpad(digits, 3, "0")).otherwise(digits)
    return counties.where(digits != "").select(F.col("county_code").alias("old_code"),
                                               F.concat(F.lit("K"), padded).alias("new_code"))


def cascade_county_recode(counties: DataFrame, facilities: DataFrame, mapping: DataFrame | None = None):
    """Re-key counties and every facility pointing at them (exact code match), as an
    update cascade would. Returns ``(report, new_counties, new_facilities)``."""
    m = saved_lookup(default_recode(counties) if mapping is None else mapping)
    new_counties = counties.join(m, F.col("county_code") == F.col("old_code"), "left").withColumn(
        "county_code", F.coalesce("new_code", "county_code")).drop("old_code", "new_code")
    new_facilities = facilities.join(m, F.col("county_code") == F.col("old_code"), "left").withColumn(
        "county_code", F.coalesce("new_code", "county_code")).drop("old_code", "new_code")
    report = new_counties.select(F.lit("counties").alias("table_name"), F.col("county_name").alias("row_key"),
                                 "county_code").unionByName(
        new_facilities.select(F.lit("facilities").alias("table_name"),
                              F.col("facility_id").cast("string").alias("row_key"), "county_code"))
    return report, new_counties, new_facilities


def restrict_county_delete(counties: DataFrame, facilities: DataFrame, codes: DataFrame | None = None):
    """Delete the requested counties unless any facility still references one of them
    (ignoring case and accents); a refusal deletes nothing. Returns ``(report, counties_after)``."""
    requested = (counties.where(F.col("county_code").startswith("K")).select("county_code")
                 if codes is None else codes.select("county_code")).distinct()
    refs = requested.join(facilities.select(F.col("county_code").alias("_fc")),
                          ci("county_code") == ci("_fc"), "left").groupBy("county_code").agg(
        F.count("_fc").alias("referencing_facilities"))
    blocked = refs.agg(F.max(F.col("referencing_facilities") > 0).alias("_blocked"))
    report = refs.crossJoin(F.broadcast(blocked)).select(  # one row
        "county_code", "referencing_facilities",
        (~F.coalesce("_blocked", F.lit(False))).alias("deleted"))
    to_delete = report.where("deleted").select(F.col("county_code").alias("_del"))
    after = counties.join(to_delete, F.col("county_code") == F.col("_del"), "left_anti")
    return report, after
