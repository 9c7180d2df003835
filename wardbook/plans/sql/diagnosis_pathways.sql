WITH kept AS (
  SELECT *, row_number() OVER (PARTITION BY facility_id, admission_date, discharge_date, length_of_stay, age, age_group, gender,
    race_ethnicity, primary_diagnosis, payer, total_charges, source_row_id ORDER BY discharge_id) AS copy FROM discharges
), stays AS (
  SELECT l.patient_id AS p, k.admission_date AS day, min(k.primary_diagnosis) OVER (PARTITION BY lower(strip_accents(k.primary_diagnosis))) AS dx
  FROM kept k JOIN patient_links l ON l.discharge_id = k.discharge_id
  WHERE (copy = 1 OR source_row_id IS NULL) AND l.patient_id IS NOT NULL AND k.admission_date IS NOT NULL AND k.primary_diagnosis IS NOT NULL
), f AS (SELECT p, dx, min(day) AS day FROM stays GROUP BY p, dx), n AS (SELECT dx, count(*) AS n FROM f GROUP BY dx),
pairs AS (SELECT a.dx AS x, b.dx AS y, count(*) AS k FROM f a JOIN f b ON a.p = b.p AND a.day < b.day GROUP BY a.dx, b.dx)
SELECT x AS first_diagnosis, y AS later_diagnosis, CAST(k AS BIGINT) AS patients,
       CAST((20000 * k::HUGEINT + nx.n) // (2 * nx.n) AS DOUBLE) / 100 AS followed_pct,
       CAST((20000 * k::HUGEINT * (SELECT count(DISTINCT p) FROM f) + nx.n * ny.n) // (2 * nx.n * ny.n) AS DOUBLE) / 10000 AS lift
FROM pairs JOIN n nx ON nx.dx = x JOIN n ny ON ny.dx = y
