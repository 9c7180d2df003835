-- Admissions per hospital by county and its percent rank on the rounded ratio.
WITH j AS (
  SELECT c.county_name AS raw, lower(strip_accents(c.county_name)) AS k, d.facility_id
  FROM discharges d
  JOIN facilities f ON d.facility_id = f.facility_id
  JOIN counties c ON lower(strip_accents(f.county_code)) = lower(strip_accents(c.county_code))
), g AS (
  SELECT min(raw) AS county_name, count(*) AS total_admissions, count(DISTINCT facility_id) AS hospital_count
  FROM j GROUP BY k
), r AS (
  SELECT county_name, CAST(total_admissions AS BIGINT) AS total_admissions, CAST(hospital_count AS BIGINT) AS hospital_count,
         ((2 * total_admissions * 100 + hospital_count) // (2 * hospital_count)) / 100.0 AS admissions_per_hospital
  FROM g
)
SELECT county_name, total_admissions, hospital_count, admissions_per_hospital::DOUBLE AS admissions_per_hospital,
       percent_rank() OVER (ORDER BY admissions_per_hospital)::DOUBLE AS burden_percentile
FROM r
