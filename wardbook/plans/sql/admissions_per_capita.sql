WITH j AS (
  SELECT c.county_name FROM discharges d JOIN facilities f ON d.facility_id = f.facility_id
  JOIN counties c ON lower(strip_accents(f.county_code)) = lower(strip_accents(c.county_code))
), t AS (SELECT min(county_name) AS county_name, count(*) AS admissions FROM j GROUP BY lower(strip_accents(county_name))),
p AS (
  SELECT lower(strip_accents(regexp_replace(trim(county_name, ' '), ' [Cc][Oo][Uu][Nn][Tt][Yy]$', ''))) AS k,
         max(population) AS population
  FROM county_population WHERE year = 2022 GROUP BY 1
)
SELECT t.county_name, CAST(t.admissions AS BIGINT) AS admissions, p.population,
       CASE WHEN p.population > 0 THEN ((2 * t.admissions * 100000 * 100 + p.population) // (2 * p.population)) / 100.0 END::DOUBLE
         AS per_100k
FROM t LEFT JOIN p ON p.k = lower(strip_accents(t.county_name))
