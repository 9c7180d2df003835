WITH g AS (
  SELECT age_group, count(*) AS admissions, sum(total_charges) AS tc,
         CAST(sum(total_charges) * 100 AS HUGEINT) AS cents, count(total_charges) AS cn
  FROM discharges GROUP BY age_group
)
SELECT age_group, CAST(admissions AS BIGINT) AS admissions,
       ((20000 * admissions + t) // (2 * t)) / 100.0 AS pct_of_total,
       CAST(tc AS DECIMAL(22,2)) AS total_charges,
       CASE WHEN cn > 0 THEN sign(cents) * ((2 * abs(cents) + cn) // (2 * cn)) / 100.0 END::DOUBLE AS avg_charges
FROM g, (SELECT count(*) AS t FROM discharges)
