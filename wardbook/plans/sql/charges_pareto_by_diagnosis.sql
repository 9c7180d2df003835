WITH c AS (
  SELECT min(primary_diagnosis) OVER (PARTITION BY lower(strip_accents(primary_diagnosis))) AS dx, total_charges
  FROM discharges
), g AS (SELECT dx, sum(total_charges) AS tc, count(total_charges) AS n FROM c GROUP BY dx),
o AS (
  SELECT dx, tc, row_number() OVER (ORDER BY tc DESC, dx NULLS FIRST) AS pos,
         CAST(sum(tc) OVER (ORDER BY tc DESC, dx NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) * 100 AS HUGEINT) AS run,
         CAST(sum(tc) OVER () * 100 AS HUGEINT) AS tot
  FROM g WHERE n > 0
)
SELECT dx AS primary_diagnosis, CAST(tc AS DECIMAL(22,2)) AS total_charges, CAST(pos AS INTEGER) AS position,
       CASE WHEN tot <> 0 THEN sign(run) * sign(tot) * ((2 * abs(run) * 10000 + abs(tot)) // (2 * abs(tot))) / 100.0 END::DOUBLE
         AS cumulative_pct
FROM o
