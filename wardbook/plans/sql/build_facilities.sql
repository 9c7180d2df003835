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
w AS (SELECT facility_name AS w_name, county_code AS w_code FROM (
        SELECT *, row_number() OVER (PARTITION BY facility_name ORDER BY county_code = 'UNK', rows DESC, county_code) AS rn FROM p)
      WHERE rn = 1),
upd AS (SELECT f.facility_id, f.facility_code, f.facility_name, coalesce(w.w_code, f.county_code) AS county_code, false AS is_new
        FROM facilities f LEFT JOIN w ON lower(strip_accents(f.facility_name)) = lower(strip_accents(w.w_name))),
nw AS (SELECT w_name, w_code FROM w WHERE NOT EXISTS (
         SELECT 1 FROM facilities f WHERE lower(strip_accents(f.facility_name)) = lower(strip_accents(w.w_name))))
SELECT * FROM upd
UNION ALL
SELECT (SELECT max(facility_id) FROM facilities) + row_number() OVER (ORDER BY w_name), NULL, w_name, w_code, true FROM nw
