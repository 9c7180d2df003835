WITH used AS (
  SELECT min(age_group) OVER (PARTITION BY lower(strip_accents(age_group))) AS g,
         min(primary_diagnosis) OVER (PARTITION BY lower(strip_accents(primary_diagnosis))) AS d, CAST(total_charges AS DOUBLE) AS c
  FROM discharges WHERE total_charges >= 0
), gs AS (SELECT g, count(*) AS n FROM used GROUP BY g), ds AS (SELECT d, count(*) AS n, avg(c) AS m FROM used GROUP BY d),
t AS (SELECT count(*) AS n, avg(c) AS m FROM used), gd AS (SELECT g, d, count(*) AS n, avg(c) AS m FROM used GROUP BY g, d)
SELECT gs.g AS age_group, ds.d AS primary_diagnosis, CAST(coalesce(gd.n, 0) AS BIGINT) AS admissions,
       round((coalesce(gd.n, 0) / gs.n::DOUBLE - ds.n / t.n::DOUBLE) * (ds.m - t.m), 2) AS mix_effect,
       round(coalesce(gd.n / gs.n::DOUBLE * (gd.m - ds.m), 0), 2) AS rate_effect
FROM gs CROSS JOIN ds CROSS JOIN t LEFT JOIN gd ON gd.g IS NOT DISTINCT FROM gs.g AND gd.d IS NOT DISTINCT FROM ds.d
