SELECT 'facilities' AS child_table, 'county_code' AS child_column, 'counties' AS parent_table,
       CAST(count(*) AS BIGINT) AS violations, CAST(count(DISTINCT lower(strip_accents(county_code))) AS BIGINT) AS missing_keys
FROM facilities f WHERE county_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM counties c WHERE lower(strip_accents(c.county_code)) = lower(strip_accents(f.county_code)))
UNION ALL
SELECT 'discharges', 'facility_id', 'facilities', CAST(count(*) AS BIGINT), CAST(count(DISTINCT facility_id) AS BIGINT)
FROM discharges d WHERE facility_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM facilities f WHERE f.facility_id = d.facility_id)
UNION ALL
SELECT 'discharges', 'payer', 'payers', CAST(count(*) AS BIGINT), CAST(count(DISTINCT lower(strip_accents(payer))) AS BIGINT)
FROM discharges d WHERE payer IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM payers p WHERE lower(strip_accents(p.payer_code)) = lower(strip_accents(d.payer)))
