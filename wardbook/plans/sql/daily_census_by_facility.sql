WITH s AS (
  SELECT facility_id, admission_date AS a, greatest(discharge_date, admission_date + 1) AS e
  FROM discharges WHERE admission_date IS NOT NULL AND discharge_date IS NOT NULL AND discharge_date >= admission_date
), days AS (
  SELECT facility_id, unnest(generate_series(a, e - 1, INTERVAL 1 DAY))::DATE AS day FROM s
)
SELECT facility_id, day, CAST(count(*) AS BIGINT) AS census FROM days GROUP BY ALL
