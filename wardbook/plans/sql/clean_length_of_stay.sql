WITH s AS (
  SELECT length_of_stay_raw, admission_date_raw, discharge_date_raw,
         TRY_CAST(nullif(regexp_extract(length_of_stay_raw, '^ *([+-]?[0-9]+)', 1), '') AS INTEGER) AS n,
         trim(admission_date_raw, ' ') AS a, trim(discharge_date_raw, ' ') AS d
  FROM stg_discharges
), p AS (
  SELECT *,
    CASE WHEN regexp_full_match(a, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(a, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(a, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(a, '%m/%d/%Y') AS DATE) END AS ad,
    CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(d, '%m/%d/%Y') AS DATE) END AS dd
  FROM s
)
SELECT length_of_stay_raw, admission_date_raw, discharge_date_raw,
       CAST(CASE WHEN n > 0 THEN n WHEN ad IS NOT NULL AND dd IS NOT NULL THEN greatest(dd - ad, 0) END AS INTEGER)
         AS length_of_stay
FROM p
