SELECT source_row_id, facility_name_raw, county_code_raw, county_name_raw, admission_date_raw, discharge_date_raw,
       length_of_stay_raw, age_raw, gender_raw, race_ethnicity_raw, primary_diagnosis_raw, payer_raw,
       total_charges_raw, received_at, CAST(count(*) AS BIGINT) AS copies
FROM stg_discharges
GROUP BY ALL
