WITH m AS (
  SELECT county_code AS old_code,
         'K' || CASE WHEN length(regexp_extract(county_code, '^K([0-9]+)$', 1)) < 3
                     THEN lpad(regexp_extract(county_code, '^K([0-9]+)$', 1), 3, '0')
                     ELSE regexp_extract(county_code, '^K([0-9]+)$', 1) END AS new_code
  FROM counties WHERE regexp_full_match(county_code, 'K[0-9]+')
)
SELECT 'counties' AS table_name, county_name AS row_key, coalesce(m.new_code, c.county_code) AS county_code
FROM counties c LEFT JOIN m ON c.county_code = m.old_code
UNION ALL
SELECT 'facilities', CAST(facility_id AS VARCHAR), coalesce(m.new_code, f.county_code)
FROM facilities f LEFT JOIN m ON f.county_code = m.old_code
