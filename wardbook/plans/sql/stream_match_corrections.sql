WITH s AS (
  SELECT nullif(trim(source_row_id, ' '), '') AS k, received_at AS t, total_charges_raw AS raw,
         replace(replace(nullif(trim(total_charges_raw, ' '), ''), '$', ''), ',', '') AS x, row_number() OVER () AS i FROM stg_discharges
), v AS (
  SELECT k, t, raw, i, CASE WHEN y BETWEEN 0 AND 9999999999.99 THEN CAST(y AS DECIMAL(12,2)) END AS c
  FROM (SELECT *, CASE WHEN regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?') AND length(x) < 30 THEN round(CAST(x AS DECIMAL(38, 8)), 2) END AS y FROM s WHERE k IS NOT NULL)
), m AS (
  SELECT b.k, a.t AS ft, a.c AS fc, b.t, b.c FROM v b JOIN v a ON a.k = b.k AND a.t < b.t AND a.t >= b.t - INTERVAL 720 HOUR
  QUALIFY row_number() OVER (PARTITION BY b.i ORDER BY a.t, a.raw NULLS FIRST) = 1
)
SELECT k AS source_row_id, ft AS first_received_at, fc AS first_charges, t AS received_at, c AS new_charges FROM m WHERE fc IS DISTINCT FROM c
