SELECT date_trunc('month', admission_date)::DATE AS admission_month, facility_id, primary_diagnosis, gender,
       race_ethnicity, age_group, payer, CAST(count(*) AS BIGINT) AS admissions,
       CAST(sum(total_charges) AS DECIMAL(22,2)) AS charges_sum, CAST(count(total_charges) AS BIGINT) AS charges_count,
       CAST(sum(length_of_stay) AS BIGINT) AS los_sum, CAST(count(length_of_stay) AS BIGINT) AS los_count
FROM discharges GROUP BY ALL
