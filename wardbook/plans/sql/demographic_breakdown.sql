-- Admissions and share of all fact rows per (gender, race/ethnicity) pair.
WITH g AS (
  SELECT min(gender) AS gender, min(race_ethnicity) AS race_ethnicity, count(*) AS admissions
  FROM discharges GROUP BY lower(strip_accents(gender)), lower(strip_accents(race_ethnicity))
)
SELECT gender, race_ethnicity, CAST(admissions AS BIGINT) AS admissions,
       ((20000 * admissions + t) // (2 * t)) / 100.0 AS pct_of_total
FROM g, (SELECT count(*) AS t FROM discharges)
