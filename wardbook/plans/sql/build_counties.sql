WITH cand AS (
  SELECT DISTINCT nullif(trim(county_name_raw, ' '), '') AS name, nullif(trim(county_code_raw, ' '), '') AS supplied
  FROM stg_discharges
), c2 AS (SELECT * FROM cand WHERE name IS NOT NULL AND lower(strip_accents(name)) <> 'unknown'),
per AS (SELECT lower(strip_accents(name)) AS k, min(supplied) AS supplied,
               min(left(upper(replace(name, ' ', '')), 6)) AS derived FROM c2 GROUP BY 1),
ex AS (SELECT lower(strip_accents(county_name)) AS k, min(county_code) AS code FROM counties GROUP BY 1),
coded AS (SELECT per.k, coalesce(ex.code, per.supplied, per.derived) AS code FROM per LEFT JOIN ex USING (k)),
sp AS (SELECT coded.code, max(c2.name) AS new_name FROM c2 JOIN coded ON lower(strip_accents(c2.name)) = coded.k
       GROUP BY coded.code)
SELECT coalesce(c.county_code, sp.code) AS county_code,
       CASE WHEN c.county_code IS NULL THEN sp.new_name
            WHEN c.county_code <> 'UNK' AND sp.new_name IS NOT NULL THEN sp.new_name
            ELSE c.county_name END AS county_name,
       c.county_code IS NULL AS is_new
FROM counties c FULL OUTER JOIN sp ON c.county_code = sp.code
