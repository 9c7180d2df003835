WITH j AS (
  SELECT c.county_name, d.payer
  FROM discharges d JOIN facilities f ON d.facility_id = f.facility_id
  JOIN counties c ON lower(strip_accents(f.county_code)) = lower(strip_accents(c.county_code))
), canon AS (
  SELECT min(county_name) OVER (PARTITION BY lower(strip_accents(county_name))) AS cn,
         min(payer) OVER (PARTITION BY lower(strip_accents(payer))) AS p FROM j
), g AS (SELECT cn, p, count(*) AS a FROM canon GROUP BY cn, p)
SELECT cn AS county_name, p AS payer, CAST(a AS BIGINT) AS admissions,
       ((20000 * a + sum(a) OVER (PARTITION BY cn)) // (2 * sum(a) OVER (PARTITION BY cn))) / 100.0 AS pct_of_county
FROM g
