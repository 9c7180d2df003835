WITH s AS (SELECT nullif(trim(primary_diagnosis_raw, ' '), '') AS dx FROM stg_discharges),
g AS (SELECT min(dx) AS primary_diagnosis, count(*) AS n FROM s WHERE dx IS NOT NULL GROUP BY lower(strip_accents(dx)))
SELECT primary_diagnosis, n * 100.0 / t AS est_share FROM g, (SELECT count(*) AS t FROM stg_discharges)
WHERE n * 100 >= t
