SELECT facility_id,
       min(facility_id) OVER (PARTITION BY lower(strip_accents(replace(facility_name, ' ', '')))) AS canonical_id,
       CAST(count(*) OVER (PARTITION BY lower(strip_accents(replace(facility_name, ' ', '')))) AS BIGINT) AS variants
FROM facilities
