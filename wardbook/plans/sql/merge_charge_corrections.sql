WITH k AS (
  SELECT nullif(trim(source_row_id, ' '), '') AS key, total_charges_raw,
         row_number() OVER (PARTITION BY nullif(trim(source_row_id, ' '), '')
                            ORDER BY received_at DESC, total_charges_raw NULLS FIRST) AS rn
  FROM stg_discharges
), l AS (
  SELECT key, replace(replace(nullif(trim(total_charges_raw, ' '), ''), '$', ''), ',', '') AS t FROM k
  WHERE rn = 1 AND key IS NOT NULL
), p AS (
  SELECT key, CASE WHEN regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?') AND length(t) < 30
                   THEN round(CAST(t AS DECIMAL(38, 8)), 2) END AS x FROM l
), v AS (SELECT key, CASE WHEN x >= 0 AND x <= 9999999999.99 THEN CAST(x AS DECIMAL(12,2)) END AS parsed FROM p)
SELECT d.discharge_id, d.source_row_id, d.total_charges AS old_charges,
       coalesce(v.parsed, d.total_charges) AS new_charges,
       coalesce(v.parsed, d.total_charges) IS DISTINCT FROM d.total_charges AS changed
FROM discharges d JOIN v ON d.source_row_id = v.key
