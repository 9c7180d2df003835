WITH k AS (SELECT *, nullif(trim(source_row_id, ' '), '') AS key FROM stg_discharges),
r AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY received_at DESC,
    source_row_id NULLS FIRST, facility_name_raw NULLS FIRST, county_code_raw NULLS FIRST, county_name_raw NULLS FIRST,
    admission_date_raw NULLS FIRST, discharge_date_raw NULLS FIRST, length_of_stay_raw NULLS FIRST, age_raw NULLS FIRST,
    gender_raw NULLS FIRST, race_ethnicity_raw NULLS FIRST, primary_diagnosis_raw NULLS FIRST, payer_raw NULLS FIRST,
    total_charges_raw NULLS FIRST) AS rn,
    count(*) OVER (PARTITION BY key) AS versions
  FROM k WHERE key IS NOT NULL
)
SELECT key AS source_row_id, facility_name_raw, county_code_raw, county_name_raw, admission_date_raw,
       discharge_date_raw, length_of_stay_raw, age_raw, gender_raw, race_ethnicity_raw, primary_diagnosis_raw,
       payer_raw, total_charges_raw, received_at, CAST(versions AS BIGINT) AS versions
FROM r WHERE rn = 1
