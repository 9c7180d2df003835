WITH s AS (
  SELECT CAST(received_at AS DATE) AS arrival_date, trim(discharge_date_raw, ' ') AS d FROM stg_discharges
), p AS (
  SELECT arrival_date,
    CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(d, '%m/%d/%Y') AS DATE) END AS dd
  FROM s
)
SELECT arrival_date, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE arrival_date - dd > 60) AS BIGINT) AS late_records
FROM p GROUP BY arrival_date
