WITH c AS (
  SELECT county_code, county_name, CASE WHEN county_code = 'UNK' THEN 0 ELSE 1 END AS pref FROM counties
  WHERE county_code = 'UNK' OR lower(strip_accents(county_name)) = 'unknown'
), cpick AS (SELECT county_code, county_name FROM c ORDER BY pref, county_code LIMIT 1),
f AS (SELECT min(facility_id) AS id FROM facilities WHERE lower(strip_accents(facility_name)) = 'unknown facility')
SELECT 'counties' AS table_name, coalesce((SELECT county_code FROM cpick), 'UNK') AS member_key,
       coalesce((SELECT county_name FROM cpick), 'Unknown') AS member_name,
       CAST((SELECT count(*) FROM counties) + CASE WHEN (SELECT count(*) FROM cpick) = 0 THEN 1 ELSE 0 END AS BIGINT) AS rows_after
UNION ALL
SELECT 'facilities', CAST(coalesce((SELECT id FROM f), (SELECT max(facility_id) + 1 FROM facilities)) AS VARCHAR),
       coalesce((SELECT facility_name FROM facilities WHERE facility_id = (SELECT id FROM f)), 'Unknown Facility'),
       CAST((SELECT count(*) FROM facilities) + CASE WHEN (SELECT id FROM f) IS NULL THEN 1 ELSE 0 END AS BIGINT)
