WITH s AS (
  SELECT *,
    trim(admission_date_raw, ' ') AS a, trim(discharge_date_raw, ' ') AS d,
    replace(replace(nullif(trim(total_charges_raw, ' '), ''), '$', ''), ',', '') AS m
  FROM stg_discharges
), f AS (
  SELECT *,
    (regexp_full_match(a, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND try_strptime(a, '%Y-%m-%d') IS NOT NULL)
      OR (regexp_full_match(a, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(a, '%m/%d/%Y') IS NOT NULL) AS a_ok,
    (regexp_full_match(d, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND try_strptime(d, '%Y-%m-%d') IS NOT NULL)
      OR (regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(d, '%m/%d/%Y') IS NOT NULL) AS d_ok,
    CASE WHEN regexp_full_match(m, '[+-]?[0-9]+(\.[0-9]+)?') AND length(m) < 30
         THEN round(CAST(m AS DECIMAL(38, 8)), 2) BETWEEN 0 AND 9999999999.99 ELSE false END AS m_ok
  FROM s
), cols(column_name, pos) AS (VALUES ('source_row_id', 1), ('facility_name_raw', 2), ('county_code_raw', 3),
  ('county_name_raw', 4), ('admission_date_raw', 5), ('discharge_date_raw', 6), ('length_of_stay_raw', 7),
  ('age_raw', 8), ('gender_raw', 9), ('race_ethnicity_raw', 10), ('primary_diagnosis_raw', 11), ('payer_raw', 12),
  ('total_charges_raw', 13))
SELECT column_name, CAST(count(*) AS BIGINT) AS rows_total,
  CAST(count(*) FILTER (WHERE nullif(trim(v, ' '), '') IS NULL) AS BIGINT) AS blank_rows,
  CAST(count(*) FILTER (WHERE nullif(trim(v, ' '), '') IS NOT NULL AND NOT ok) AS BIGINT) AS unparseable_rows
FROM (
  SELECT c.column_name,
    CASE c.pos WHEN 1 THEN source_row_id WHEN 2 THEN facility_name_raw WHEN 3 THEN county_code_raw
      WHEN 4 THEN county_name_raw WHEN 5 THEN admission_date_raw WHEN 6 THEN discharge_date_raw
      WHEN 7 THEN length_of_stay_raw WHEN 8 THEN age_raw WHEN 9 THEN gender_raw WHEN 10 THEN race_ethnicity_raw
      WHEN 11 THEN primary_diagnosis_raw WHEN 12 THEN payer_raw ELSE total_charges_raw END AS v,
    CASE c.pos WHEN 5 THEN a_ok WHEN 6 THEN d_ok
      WHEN 7 THEN regexp_matches(length_of_stay_raw, '^ *[+-]?[0-9]+') WHEN 8 THEN regexp_matches(age_raw, '^ *[+-]?[0-9]+')
      WHEN 13 THEN m_ok ELSE true END AS ok
  FROM f, cols c
) GROUP BY column_name
