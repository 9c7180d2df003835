SELECT gender_raw,
       CASE WHEN upper(strip_accents(trim(gender_raw, ' '))) IN ('M', 'MALE') THEN 'Male'
            WHEN upper(strip_accents(trim(gender_raw, ' '))) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(strip_accents(trim(gender_raw, ' '))) IN ('OTHER', 'O', 'NON-BINARY', 'NONBINARY') THEN 'Other'
            ELSE 'Unknown' END AS gender
FROM stg_discharges
