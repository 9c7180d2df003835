WITH n AS (
  SELECT nullif(trim(county_name_raw, ' '), '') AS name, false AS in_dim FROM stg_discharges
  UNION ALL SELECT county_name, true FROM counties
), g AS (SELECT min(name) AS county_name, bool_or(in_dim) AS in_dimension FROM n WHERE name IS NOT NULL
         GROUP BY lower(strip_accents(name))),
c AS (SELECT left(upper(replace(county_name, ' ', '')), 6) AS derived_code, county_name, in_dimension FROM g)
SELECT derived_code, county_name, in_dimension FROM c
WHERE derived_code IN (SELECT derived_code FROM c GROUP BY 1 HAVING count(*) >= 2)
