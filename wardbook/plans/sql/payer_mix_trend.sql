WITH j AS (
  SELECT c.county_name, date_trunc('month', d.admission_date)::DATE AS m, d.payer
  FROM discharges d JOIN facilities f ON d.facility_id = f.facility_id
  JOIN counties c ON lower(strip_accents(f.county_code)) = lower(strip_accents(c.county_code))
), canon AS (
  SELECT min(county_name) OVER (PARTITION BY lower(strip_accents(county_name))) AS cn, m,
         min(payer) OVER (PARTITION BY lower(strip_accents(payer))) AS p FROM j
), g AS (SELECT cn, m, p, count(*) AS a FROM canon GROUP BY cn, m, p)
SELECT cn AS county_name, m AS admission_month, p AS payer, CAST(a AS BIGINT) AS admissions,
       ((20000 * a + sum(a) OVER (PARTITION BY cn, m)) // (2 * sum(a) OVER (PARTITION BY cn, m))) / 100.0 AS pct_of_month
FROM g
