WITH s AS (SELECT nullif(trim(facility_name_raw, ' '), '') AS name, trim(admission_date_raw, ' ') AS a FROM stg_discharges),
names AS (SELECT DISTINCT name FROM s WHERE name IS NOT NULL),
ids AS (
  SELECT name, coalesce((SELECT min(facility_id) FROM facilities f WHERE lower(strip_accents(f.facility_name)) = lower(strip_accents(name))),
    (SELECT min(facility_id) FROM facilities f WHERE lower(strip_accents(replace(f.facility_name, ' ', ''))) = lower(strip_accents(replace(name, ' ', ''))))) AS id
  FROM names
), placed AS (
  SELECT id, CAST(date_trunc('month', CASE WHEN regexp_full_match(a, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(a, '%Y-%m-%d')
    WHEN regexp_full_match(a, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(a, '%m/%d/%Y') END) AS DATE) AS m
  FROM s JOIN ids USING (name) WHERE id NOT IN (SELECT facility_id FROM facilities WHERE lower(strip_accents(facility_name)) = 'unknown facility')
), new AS (SELECT id, m, count(*) AS n FROM placed WHERE m IS NOT NULL GROUP BY id, m),
old AS (SELECT facility_id AS id, CAST(date_trunc('month', admission_date) AS DATE) AS m, count(*) AS n FROM discharges GROUP BY ALL)
SELECT coalesce(old.id, new.id) AS facility_id, coalesce(old.m, new.m) AS admission_month, CAST(coalesce(old.n, 0) AS BIGINT) AS rows_before,
       CAST(coalesce(new.n, old.n) AS BIGINT) AS rows_after, new.n IS NOT NULL AS replaced
FROM old FULL JOIN new ON old.id = new.id AND old.m = new.m
