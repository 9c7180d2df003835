-- Each month's rows give the hospitals they name a county; neighbouring months with the same one are one period.
WITH s AS (
  SELECT CAST(date_trunc('month', received_at) AS DATE) AS b, nullif(trim(facility_name_raw, ' '), '') AS name,
         nullif(trim(county_code_raw, ' '), '') AS code, coalesce(nullif(trim(county_name_raw, ' '), ''), 'Unknown') AS cname FROM stg_discharges
), codes AS (SELECT code, (SELECT min(county_code) FROM counties c WHERE lower(strip_accents(c.county_code)) = lower(strip_accents(x.code))) AS cc FROM (SELECT DISTINCT code FROM s) x),
cnames AS (SELECT cname, (SELECT min(county_code) FROM counties c WHERE lower(strip_accents(c.county_name)) = lower(strip_accents(x.cname))) AS cc FROM (SELECT DISTINCT cname FROM s) x),
votes AS (
  SELECT b, lower(strip_accents(name)) AS k, coalesce(codes.cc, cnames.cc, 'UNK') AS cc, count(*) AS n
  FROM s LEFT JOIN codes ON codes.code = s.code JOIN cnames ON cnames.cname = s.cname WHERE name IS NOT NULL GROUP BY ALL
), loads AS (SELECT b, k, cc FROM votes QUALIFY row_number() OVER (PARTITION BY b, k ORDER BY cc = 'UNK', n DESC, cc) = 1),
steps AS (
  SELECT facility_id AS f, county_code AS cc, DATE '0001-01-01' AS since FROM facilities
  UNION ALL SELECT facility_id, cc, b FROM facilities JOIN loads ON k = lower(strip_accents(facility_name))
), changes AS (SELECT * FROM steps QUALIFY cc IS DISTINCT FROM lag(cc) OVER (PARTITION BY f ORDER BY since) OR since = DATE '0001-01-01'),
periods AS (SELECT f, cc, since, lead(since) OVER (PARTITION BY f ORDER BY since) AS next FROM changes)
SELECT f AS facility_id, cc AS county_code, nullif(since, DATE '0001-01-01') AS valid_from, CAST(next - 1 AS DATE) AS valid_to, CAST(count(d.discharge_id) AS BIGINT) AS admissions
FROM periods LEFT JOIN discharges d ON d.facility_id = f AND d.admission_date >= since AND (next IS NULL OR d.admission_date < next)
GROUP BY f, cc, since, next
