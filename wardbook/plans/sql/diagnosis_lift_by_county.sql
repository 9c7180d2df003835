WITH j AS (
  SELECT c.county_name, d.primary_diagnosis
  FROM discharges d JOIN facilities f ON d.facility_id = f.facility_id
  JOIN counties c ON lower(strip_accents(f.county_code)) = lower(strip_accents(c.county_code))
  WHERE d.primary_diagnosis IS NOT NULL
), canon AS (
  SELECT min(county_name) OVER (PARTITION BY lower(strip_accents(county_name))) AS cn,
         min(primary_diagnosis) OVER (PARTITION BY lower(strip_accents(primary_diagnosis))) AS dx FROM j
), g AS (SELECT cn, dx, CAST(count(*) AS HUGEINT) AS a FROM canon GROUP BY cn, dx),
w AS (SELECT *, sum(a) OVER (PARTITION BY cn) AS c, sum(a) OVER (PARTITION BY dx) AS d, sum(a) OVER () AS n FROM g)
SELECT cn AS county_name, dx AS primary_diagnosis, CAST(a AS BIGINT) AS admissions,
       (((2 * a * n * 10000) + c * d) // (2 * c * d)) / 10000.0 AS lift
FROM w
