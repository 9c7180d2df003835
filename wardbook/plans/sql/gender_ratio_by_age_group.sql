WITH g AS (
  SELECT age_group, count(*) FILTER (WHERE lower(strip_accents(gender)) = 'female') AS female,
         count(*) FILTER (WHERE lower(strip_accents(gender)) = 'male') AS male
  FROM discharges GROUP BY age_group
  UNION ALL
  SELECT 'All', count(*) FILTER (WHERE lower(strip_accents(gender)) = 'female'),
         count(*) FILTER (WHERE lower(strip_accents(gender)) = 'male') FROM discharges
)
SELECT age_group, CAST(female AS BIGINT) AS female, CAST(male AS BIGINT) AS male,
       CASE WHEN male > 0 THEN ((20000 * female + male) // (2 * male)) / 10000.0 END::DOUBLE AS female_to_male
FROM g
