SELECT CAST(sum(CASE WHEN lower(strip_accents(gender)) = 'unknown' THEN 1 ELSE 0 END) AS BIGINT) AS unknown_gender,
       CAST(sum(CASE WHEN lower(strip_accents(race_ethnicity)) = 'unknown' THEN 1 ELSE 0 END) AS BIGINT) AS unknown_race_eth,
       CAST(sum(CASE WHEN primary_diagnosis IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_primary_dx,
       CAST(sum(CASE WHEN lower(strip_accents(payer)) = 'unknown' THEN 1 ELSE 0 END) AS BIGINT) AS unknown_payer
FROM discharges
