WITH b AS (
  SELECT CASE WHEN length_of_stay IS NULL THEN 'missing' WHEN length_of_stay < 0 THEN 'negative'
              WHEN length_of_stay <= 3 THEN CAST(length_of_stay AS VARCHAR)
              WHEN length_of_stay <= 7 THEN '4-7' WHEN length_of_stay <= 14 THEN '8-14'
              WHEN length_of_stay <= 30 THEN '15-30' WHEN length_of_stay <= 90 THEN '31-90' ELSE '91+' END AS stay_band
  FROM discharges
)
SELECT stay_band, CAST(count(*) AS BIGINT) AS admissions,
       ((20000 * count(*) + max(t)) // (2 * max(t))) / 100.0 AS pct_of_total
FROM b, (SELECT count(*) AS t FROM discharges) GROUP BY stay_band
