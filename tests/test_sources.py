"""Reading raw extracts: declared schema, no inference, text kept exactly."""

import pytest

from tests import builders as B
from wardbook.sources.tables import read_staging


def test_csv_extract_round_trips_exactly(spark, tmp_path):
    # Made-up raw rows: padding, NULL next to empty text, a long value, quotes and commas.
    rows = [{"source_row_id": " 7 ", "facility_name_raw": "", "county_name_raw": None,
             "primary_diagnosis_raw": "x" * 300, "total_charges_raw": '$1,234.50', "payer_raw": 'Blue "Cross"'},
            {"source_row_id": None, "facility_name_raw": "  Mercy  ", "gender_raw": "f"}]
    df = B.staging(spark, rows)
    path = str(tmp_path / "extract")
    (df.write.option("header", True).option("emptyValue", '""').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    back = read_staging(spark, path, fmt="csv")
    assert back.columns == df.columns
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_parquet_extract_without_a_declared_column_fails(spark, tmp_path):
    df = B.staging(spark, [{"source_row_id": "1"}]).drop("payer_raw")
    path = str(tmp_path / "short")
    df.write.parquet(path)
    with pytest.raises(ValueError, match="payer_raw"):
        read_staging(spark, path)
