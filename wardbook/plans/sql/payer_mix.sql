-- Admissions and share of all fact rows per payer.
WITH g AS (
  SELECT min(payer) AS payer, count(*) AS admissions FROM discharges GROUP BY lower(strip_accents(payer))
)
SELECT payer, CAST(admissions AS BIGINT) AS admissions,
       ((20000 * admissions + t) // (2 * t)) / 100.0 AS pct_of_total
FROM g, (SELECT count(*) AS t FROM discharges)
