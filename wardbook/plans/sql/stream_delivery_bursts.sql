WITH names AS (SELECT DISTINCT nullif(trim(facility_name_raw, ' '), '') AS name FROM stg_discharges),
ids AS (
  SELECT name, coalesce((SELECT min(facility_id) FROM facilities f WHERE lower(strip_accents(f.facility_name)) = lower(strip_accents(name))),
    (SELECT min(facility_id) FROM facilities f WHERE lower(strip_accents(replace(f.facility_name, ' ', ''))) = lower(strip_accents(replace(name, ' ', ''))))) AS id
  FROM names
), s AS (SELECT id, received_at AS t FROM stg_discharges JOIN ids ON name = nullif(trim(facility_name_raw, ' '), '') WHERE id IS NOT NULL),
g AS (SELECT *, t - lag(t) OVER (PARTITION BY id ORDER BY t) >= INTERVAL 168 HOUR AS apart FROM s),
n AS (SELECT *, count(*) FILTER (WHERE apart) OVER (PARTITION BY id ORDER BY t) AS burst FROM g),
b AS (SELECT id, burst, min(t) AS a, max(t) AS z, count(*) AS n FROM n GROUP BY id, burst)
SELECT id AS facility_id, a AS burst_start, z AS burst_end, CAST(n AS BIGINT) AS records, lag(z) OVER (PARTITION BY id ORDER BY burst) AS silent_since FROM b
