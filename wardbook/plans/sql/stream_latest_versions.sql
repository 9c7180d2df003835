WITH k AS (
  SELECT nullif(trim(source_row_id, ' '), '') AS key, received_at, total_charges_raw,
         row_number() OVER (PARTITION BY nullif(trim(source_row_id, ' '), '')
                            ORDER BY received_at DESC, total_charges_raw NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY nullif(trim(source_row_id, ' '), '')) AS versions
  FROM stg_discharges
)
SELECT key AS source_row_id, received_at, total_charges_raw, CAST(versions AS BIGINT) AS versions
FROM k WHERE rn = 1 AND key IS NOT NULL
