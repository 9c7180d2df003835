SELECT discharge_id,
       source_row_id IS NULL OR discharge_id = min(discharge_id) OVER w AS kept,
       CASE WHEN source_row_id IS NULL THEN discharge_id ELSE min(discharge_id) OVER w END AS kept_id
FROM discharges
WINDOW w AS (PARTITION BY facility_id, admission_date, discharge_date, length_of_stay, age, age_group, gender,
             race_ethnicity, primary_diagnosis, payer, total_charges, source_row_id)
