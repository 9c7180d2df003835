WITH s AS (
  SELECT nullif(trim(facility_name_raw, ' '), '') AS name, nullif(trim(county_code_raw, ' '), '') AS code,
         coalesce(nullif(trim(county_name_raw, ' '), ''), 'Unknown') AS cname
  FROM stg_discharges
), r AS (
  SELECT s.name,
         coalesce((SELECT min(c.county_code) FROM counties c WHERE lower(strip_accents(c.county_code)) = lower(strip_accents(s.code))),
                  (SELECT min(c.county_code) FROM counties c WHERE lower(strip_accents(c.county_name)) = lower(strip_accents(s.cname))),
                  'UNK') AS county_code
  FROM s WHERE s.name IS NOT NULL
), canon AS (SELECT min(name) OVER (PARTITION BY lower(strip_accents(name))) AS facility_name, county_code FROM r),
p AS (SELECT facility_name, county_code, count(*) AS rows FROM canon GROUP BY ALL),
m AS (SELECT *, count(*) OVER (PARTITION BY facility_name) AS k,
             row_number() OVER (PARTITION BY facility_name ORDER BY county_code = 'UNK', rows DESC, county_code) AS rn FROM p)
SELECT facility_name, county_code, CAST(rows AS BIGINT) AS rows, rn = 1 AS chosen FROM m WHERE k >= 2
