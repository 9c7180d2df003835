WITH k AS (
  SELECT 'counties' AS t, 'county_code' AS c, lower(strip_accents(county_code)) AS v FROM counties
  UNION ALL SELECT 'counties', 'county_name', lower(strip_accents(county_name)) FROM counties
  UNION ALL SELECT 'facilities', 'facility_id', CAST(facility_id AS VARCHAR) FROM facilities
  UNION ALL SELECT 'facilities', 'facility_name', lower(strip_accents(facility_name)) FROM facilities
  UNION ALL SELECT 'payers', 'payer_code', lower(strip_accents(payer_code)) FROM payers
  UNION ALL SELECT 'payers', 'display_name', lower(strip_accents(display_name)) FROM payers
  UNION ALL SELECT 'discharges', 'discharge_id', CAST(discharge_id AS VARCHAR) FROM discharges
), g AS (SELECT t, c, v, count(*) AS n FROM k WHERE v IS NOT NULL GROUP BY ALL),
keys(t, c) AS (VALUES ('counties', 'county_code'), ('counties', 'county_name'), ('facilities', 'facility_id'),
  ('facilities', 'facility_name'), ('payers', 'payer_code'), ('payers', 'display_name'), ('discharges', 'discharge_id'))
SELECT keys.t AS table_name, keys.c AS key_column,
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS violations,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_values
FROM keys LEFT JOIN g ON g.t = keys.t AND g.c = keys.c GROUP BY keys.t, keys.c
