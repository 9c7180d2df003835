-- Admissions, exact total charges and smallest code per county.
WITH j AS (
  SELECT c.county_name, c.county_code, d.total_charges
  FROM discharges d
  JOIN facilities f ON d.facility_id = f.facility_id
  JOIN counties c ON lower(strip_accents(f.county_code)) = lower(strip_accents(c.county_code))
)
SELECT min(county_name) AS county_name, min(county_code) AS county_code, CAST(count(*) AS BIGINT) AS admissions,
       CAST(sum(total_charges) AS DECIMAL(22,2)) AS total_charges
FROM j GROUP BY lower(strip_accents(county_name))
