WITH c AS (
  SELECT discharge_id, min(primary_diagnosis) OVER (PARTITION BY lower(strip_accents(primary_diagnosis))) AS dx,
         total_charges
  FROM discharges WHERE primary_diagnosis IS NOT NULL AND total_charges >= 0
), q AS (
  SELECT dx, count(*) AS n, quantile_cont(CAST(total_charges AS DOUBLE), 0.25) AS q1,
         quantile_cont(CAST(total_charges AS DOUBLE), 0.75) AS q3
  FROM c GROUP BY dx
)
SELECT c.discharge_id, c.dx AS primary_diagnosis, c.total_charges, q.q3 + 3 * (q.q3 - q.q1) AS upper_fence
FROM c JOIN q USING (dx)
WHERE q.n >= 10 AND CAST(c.total_charges AS DOUBLE) > q.q3 + 3 * (q.q3 - q.q1)
