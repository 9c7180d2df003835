WITH c AS (
  SELECT min(primary_diagnosis) OVER (PARTITION BY lower(strip_accents(primary_diagnosis))) AS dx, total_charges
  FROM discharges
)
SELECT dx AS primary_diagnosis, CAST(count(total_charges) AS BIGINT) AS charged_rows,
       quantile_cont(CAST(total_charges AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(total_charges AS DOUBLE), 0.9) AS p90
FROM c WHERE total_charges IS NOT NULL GROUP BY dx
