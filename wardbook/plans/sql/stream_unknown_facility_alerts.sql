WITH s AS (SELECT CAST(received_at AS DATE) AS arrival_date, nullif(trim(facility_name_raw, ' '), '') AS name FROM stg_discharges),
m AS (
  SELECT arrival_date,
         name IS NULL OR (
           NOT EXISTS (SELECT 1 FROM facilities f WHERE lower(strip_accents(f.facility_name)) = lower(strip_accents(s.name)))
           AND NOT EXISTS (SELECT 1 FROM facilities f WHERE lower(strip_accents(replace(f.facility_name, ' ', '')))
                                                          = lower(strip_accents(replace(s.name, ' ', ''))))) AS unmatched
  FROM s
)
SELECT arrival_date, CAST(count(*) FILTER (WHERE unmatched) AS BIGINT) AS unmatched_records, CAST(count(*) AS BIGINT) AS records
FROM m GROUP BY arrival_date HAVING count(*) FILTER (WHERE unmatched) > 0
