WITH s AS (
  SELECT total_charges_raw, replace(replace(nullif(trim(total_charges_raw, ' '), ''), '$', ''), ',', '') AS t
  FROM stg_discharges
), v AS (
  SELECT total_charges_raw,
         CASE WHEN regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?') AND length(t) < 30
              THEN round(CAST(t AS DECIMAL(38, 8)), 2) END AS x
  FROM s
)
SELECT total_charges_raw,
       CASE WHEN x >= 0 AND x <= 9999999999.99 THEN CAST(x AS DECIMAL(12,2)) END AS total_charges
FROM v
