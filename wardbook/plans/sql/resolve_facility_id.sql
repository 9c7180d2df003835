WITH s AS (SELECT facility_name_raw, nullif(trim(facility_name_raw, ' '), '') AS name FROM stg_discharges),
t1 AS (SELECT s2.name, min(f.facility_id) AS id FROM (SELECT DISTINCT name FROM s) s2
       JOIN facilities f ON lower(strip_accents(f.facility_name)) = lower(strip_accents(s2.name)) GROUP BY s2.name),
t2 AS (SELECT s2.name, min(f.facility_id) AS id FROM (SELECT DISTINCT name FROM s) s2
       JOIN facilities f ON lower(strip_accents(replace(f.facility_name, ' ', ''))) = lower(strip_accents(replace(s2.name, ' ', '')))
       GROUP BY s2.name),
u AS (SELECT min(facility_id) AS id FROM facilities WHERE lower(strip_accents(facility_name)) = 'unknown facility')
SELECT s.facility_name_raw, coalesce(t1.id, t2.id, u.id) AS facility_id,
       CAST(CASE WHEN t1.id IS NOT NULL THEN 1 WHEN t2.id IS NOT NULL THEN 2 ELSE 3 END AS INTEGER) AS match_tier
FROM s LEFT JOIN t1 ON t1.name = s.name LEFT JOIN t2 ON t2.name = s.name, u
