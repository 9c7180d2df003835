WITH s AS (
  SELECT 'gender' AS dimension, gender AS value FROM discharges
  UNION ALL SELECT 'race_ethnicity', race_ethnicity FROM discharges
  UNION ALL SELECT 'age_group', age_group FROM discharges
), g AS (
  SELECT dimension, min(value) AS value, count(*) AS admissions FROM s GROUP BY dimension, lower(strip_accents(value))
)
SELECT dimension, value, CAST(admissions AS BIGINT) AS admissions,
       ((20000 * admissions + t) // (2 * t)) / 100.0 AS pct_of_total
FROM g, (SELECT count(*) AS t FROM discharges)
