WITH used AS (
  SELECT f.facility_id, f.facility_name, d.total_charges AS c,
         avg(CAST(d.total_charges AS DOUBLE)) OVER (PARTITION BY lower(strip_accents(d.primary_diagnosis)), lower(strip_accents(d.age_group))) AS e
  FROM discharges d JOIN facilities f ON f.facility_id = d.facility_id WHERE d.total_charges >= 0
)
SELECT facility_id, facility_name, CAST(count(*) AS BIGINT) AS admissions, CAST(sum(c) AS DECIMAL(22,2)) AS actual_charges, sum(e) AS expected_charges,
       CASE WHEN sum(e) <> 0 THEN CAST(sum(c) AS DOUBLE) / sum(e) END AS charge_index
FROM used GROUP BY facility_id, facility_name
