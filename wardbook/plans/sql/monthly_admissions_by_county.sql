WITH j AS (
  SELECT c.county_name, date_trunc('month', d.admission_date)::DATE AS m, d.total_charges
  FROM discharges d JOIN facilities f ON d.facility_id = f.facility_id
  JOIN counties c ON lower(strip_accents(f.county_code)) = lower(strip_accents(c.county_code))
), canon AS (SELECT min(county_name) OVER (PARTITION BY lower(strip_accents(county_name))) AS cn, m, total_charges FROM j)
SELECT cn AS county_name, m AS admission_month, CAST(count(*) AS BIGINT) AS admissions,
       CAST(sum(total_charges) AS DECIMAL(22,2)) AS total_charges
FROM canon GROUP BY cn, m
