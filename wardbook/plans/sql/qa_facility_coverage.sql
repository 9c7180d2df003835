WITH u AS (SELECT min(facility_id) AS uid FROM facilities WHERE lower(strip_accents(facility_name)) = 'unknown facility')
SELECT CAST(count(*) AS BIGINT) AS discharges_rows,
       CAST(sum(CASE WHEN facility_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_facility_id,
       CAST(CASE WHEN max(u.uid) IS NOT NULL THEN sum(CASE WHEN facility_id = u.uid THEN 1 ELSE 0 END) END AS BIGINT)
         AS unknown_facility_rows
FROM discharges, u
