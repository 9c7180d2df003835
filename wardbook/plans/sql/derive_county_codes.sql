SELECT county_code_raw, county_name_raw,
       coalesce(nullif(trim(county_code_raw, ' '), ''),
                nullif(left(upper(replace(trim(county_name_raw, ' '), ' ', '')), 6), ''), 'UNK') AS county_code,
       coalesce(nullif(trim(county_name_raw, ' '), ''), 'Unknown') AS county_name,
       CAST(count(*) AS BIGINT) AS rows
FROM stg_discharges GROUP BY county_code_raw, county_name_raw
