WITH s AS (SELECT nullif(trim(facility_name_raw, ' '), '') AS name FROM stg_discharges),
unk AS (
  SELECT name FROM s WHERE name IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM facilities f WHERE lower(strip_accents(f.facility_name)) = lower(strip_accents(s.name)))
    AND NOT EXISTS (SELECT 1 FROM facilities f WHERE lower(strip_accents(replace(f.facility_name, ' ', '')))
                                                   = lower(strip_accents(replace(s.name, ' ', ''))))
)
SELECT min(name) AS facility_name, CAST(count(*) AS BIGINT) AS rows FROM unk GROUP BY lower(strip_accents(name))
