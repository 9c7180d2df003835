SELECT 'staging_rows' AS metric, CAST(count(*) AS BIGINT) AS value FROM stg_discharges
UNION ALL
SELECT 'fact_rows_loaded', CAST(count(*) AS BIGINT) FROM discharges
