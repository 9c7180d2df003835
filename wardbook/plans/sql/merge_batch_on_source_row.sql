WITH b AS (SELECT nullif(trim(source_row_id, ' '), '') AS key FROM stg_discharges),
ins AS (
  SELECT DISTINCT key FROM b WHERE key IS NOT NULL
    AND key NOT IN (SELECT source_row_id FROM discharges WHERE source_row_id IS NOT NULL)
  UNION ALL SELECT key FROM b WHERE key IS NULL
), merged AS (
  SELECT source_row_id, false AS from_batch FROM discharges
  UNION ALL SELECT key, true FROM ins
)
SELECT source_row_id, from_batch, CAST(count(*) AS BIGINT) AS rows FROM merged GROUP BY ALL
