WITH r AS (
  SELECT DISTINCT county_code FROM counties WHERE starts_with(county_code, 'K')
), refs AS (
  SELECT r.county_code,
         (SELECT count(*) FROM facilities f WHERE lower(strip_accents(f.county_code)) = lower(strip_accents(r.county_code)))
           AS referencing_facilities
  FROM r
)
SELECT county_code, CAST(referencing_facilities AS BIGINT) AS referencing_facilities,
       NOT coalesce((SELECT bool_or(referencing_facilities > 0) FROM refs), false) AS deleted
FROM refs
