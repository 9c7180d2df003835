WITH s AS (
  SELECT nullif(trim(source_row_id, ' '), '') AS source_row_id, received_at, trim(discharge_date_raw, ' ') AS d
  FROM stg_discharges
), p AS (
  SELECT source_row_id, received_at,
    CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(d, '%m/%d/%Y') AS DATE) END AS discharge_date
  FROM s
)
SELECT source_row_id, discharge_date, received_at, CAST(CAST(received_at AS DATE) - discharge_date AS INTEGER) AS days_late
FROM p WHERE CAST(received_at AS DATE) - discharge_date > 60
