WITH v AS (
  SELECT CAST(date_trunc('month', received_at) AS DATE) AS b, unnest([
    {'c': 'facility_name_raw', 'v': facility_name_raw}, {'c': 'county_name_raw', 'v': county_name_raw}, {'c': 'gender_raw', 'v': gender_raw},
    {'c': 'race_ethnicity_raw', 'v': race_ethnicity_raw}, {'c': 'primary_diagnosis_raw', 'v': primary_diagnosis_raw}, {'c': 'payer_raw', 'v': payer_raw}]) AS x
  FROM stg_discharges
), n AS (SELECT b, x.c AS c, coalesce(lower(strip_accents(nullif(trim(x.v, ' '), ''))), '') AS v, count(*) AS n FROM v GROUP BY ALL),
batches AS (SELECT c, b, sum(n) AS rows FROM n GROUP BY c, b),
vals AS (SELECT c, v, min(b) AS first FROM n GROUP BY c, v),
earlier AS (SELECT t.c, t.b, t.rows, sum(n.n) AS rows_before FROM batches t LEFT JOIN n ON n.c = t.c AND n.b < t.b GROUP BY t.c, t.b, t.rows),
pairs AS (
  SELECT e.c, e.b, e.rows, e.rows_before, vals.v, coalesce(max(now.n), 0) AS here, coalesce(sum(old.n), 0) AS before
  FROM earlier e JOIN vals ON vals.c = e.c AND vals.first <= e.b
  LEFT JOIN n now ON now.c = e.c AND now.b = e.b AND now.v = vals.v LEFT JOIN n old ON old.c = e.c AND old.b < e.b AND old.v = vals.v GROUP BY ALL
)
SELECT b AS batch_month, c AS column_name, CAST(rows AS BIGINT) AS records,
       CASE WHEN rows_before IS NOT NULL THEN CAST(coalesce(sum(here) FILTER (WHERE before = 0), 0) AS BIGINT) END AS unseen_records,
       sum(abs(here / rows::DOUBLE - before / rows_before::DOUBLE)) / 2 AS distance
FROM pairs GROUP BY b, c, rows, rows_before
