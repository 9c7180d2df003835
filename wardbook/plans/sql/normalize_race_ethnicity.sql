WITH s AS (SELECT race_ethnicity_raw, upper(strip_accents(race_ethnicity_raw)) AS u FROM stg_discharges)
SELECT race_ethnicity_raw,
       CASE WHEN contains(u, 'BLACK') THEN 'Black/African American'
            WHEN contains(u, 'HISP') THEN 'Hispanic/Latino'
            WHEN contains(u, 'ASIAN') THEN 'Asian'
            WHEN contains(u, 'WHITE') THEN 'White'
            WHEN contains(u, 'NATIVE') OR contains(u, 'AMERICAN INDIAN') THEN 'American Indian/Alaska Native'
            WHEN contains(u, 'PACIFIC') OR contains(u, 'HAWAII') THEN 'Native Hawaiian/Other Pacific Islander'
            WHEN nullif(trim(race_ethnicity_raw, ' '), '') IS NULL THEN 'Unknown'
            ELSE 'Other' END AS race_ethnicity
FROM s
