WITH s AS (
  SELECT age_raw, TRY_CAST(nullif(regexp_extract(age_raw, '^ *([+-]?[0-9]+)', 1), '') AS INTEGER) AS n
  FROM stg_discharges
)
SELECT age_raw,
       CAST(CASE WHEN n BETWEEN 0 AND 120 THEN n END AS SMALLINT) AS age,
       CASE WHEN n < 18 THEN '0–17' WHEN n < 30 THEN '18–29' WHEN n < 45 THEN '30–44'
            WHEN n < 65 THEN '45–64' WHEN n >= 65 THEN '65+' END AS age_group
FROM s
