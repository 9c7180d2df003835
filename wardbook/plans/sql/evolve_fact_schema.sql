SELECT discharge_id, facility_id, admission_date, discharge_date, length_of_stay, age, age_group, gender,
       race_ethnicity, primary_diagnosis, payer, total_charges, source_row_id, created_at, updated_at
FROM discharges
