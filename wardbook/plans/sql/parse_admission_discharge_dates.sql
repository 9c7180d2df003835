WITH s AS (SELECT admission_date_raw, discharge_date_raw, trim(admission_date_raw, ' ') AS a,
                  trim(discharge_date_raw, ' ') AS d FROM stg_discharges)
SELECT admission_date_raw, discharge_date_raw,
       CASE WHEN regexp_full_match(a, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(a, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(a, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(a, '%m/%d/%Y') AS DATE)
       END AS admission_date,
       CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(d, '%m/%d/%Y') AS DATE)
       END AS discharge_date
FROM s
