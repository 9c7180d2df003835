-- Groups of eleven stays and more; what is left loses its county, then race, then age, and is grouped anew each time.
WITH kept AS (
  SELECT *, row_number() OVER (PARTITION BY facility_id, admission_date, discharge_date, length_of_stay, age, age_group, gender,
    race_ethnicity, primary_diagnosis, payer, total_charges, source_row_id ORDER BY discharge_id) AS copy FROM discharges
), s AS (
  SELECT f.county_code AS c, d.age_group AS a, d.gender AS g, d.race_ethnicity AS r
  FROM kept d LEFT JOIN facilities f ON f.facility_id = d.facility_id WHERE copy = 1 OR source_row_id IS NULL
), s0 AS (
  SELECT min(c) OVER (PARTITION BY lower(strip_accents(c))) AS c, min(a) OVER (PARTITION BY lower(strip_accents(a))) AS a,
         min(g) OVER (PARTITION BY lower(strip_accents(g))) AS g, min(r) OVER (PARTITION BY lower(strip_accents(r))) AS r FROM s
), n0 AS (SELECT *, count(*) OVER (PARTITION BY c, a, g, r) AS n FROM s0),
n1 AS (SELECT a, g, r, count(*) OVER (PARTITION BY a, g, r) AS n FROM n0 WHERE n < 11),
n2 AS (SELECT a, g, count(*) OVER (PARTITION BY a, g) AS n FROM n1 WHERE n < 11),
n3 AS (SELECT g, count(*) OVER (PARTITION BY g) AS n FROM n2 WHERE n < 11)
SELECT c AS county_code, a AS age_group, g AS gender, r AS race_ethnicity, 0 AS masked, count(*) AS admissions FROM n0 WHERE n >= 11 GROUP BY ALL
UNION ALL SELECT '*', a, g, r, 1, count(*) FROM n1 WHERE n >= 11 GROUP BY ALL
UNION ALL SELECT '*', a, g, '*', 2, count(*) FROM n2 WHERE n >= 11 GROUP BY ALL
UNION ALL SELECT '*', '*', g, '*', 3, count(*) FROM n3 WHERE n >= 11 GROUP BY ALL
