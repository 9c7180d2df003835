-- At most five diagnoses per county by admissions; ties by diagnosis (binary, NULL first).
WITH j AS (
  SELECT c.county_name, d.primary_diagnosis
  FROM discharges d
  JOIN facilities f ON d.facility_id = f.facility_id
  JOIN counties c ON lower(strip_accents(f.county_code)) = lower(strip_accents(c.county_code))
), canon AS (
  SELECT *, min(county_name) OVER (PARTITION BY lower(strip_accents(county_name))) AS cn,
            min(primary_diagnosis) OVER (PARTITION BY lower(strip_accents(primary_diagnosis))) AS dx
  FROM j
), g AS (
  SELECT cn AS county_name, dx AS primary_diagnosis, count(*) AS admissions FROM canon GROUP BY cn, dx
)
SELECT county_name, primary_diagnosis, CAST(admissions AS BIGINT) AS admissions
FROM (SELECT *, row_number() OVER (PARTITION BY county_name ORDER BY admissions DESC, primary_diagnosis NULLS FIRST) AS rn FROM g)
WHERE rn <= 5
