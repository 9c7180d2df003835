SELECT source_row_id AS source_row_id_raw, primary_diagnosis_raw,
       nullif(trim(source_row_id, ' '), '') AS source_row_id,
       nullif(trim(primary_diagnosis_raw, ' '), '') AS primary_diagnosis
FROM stg_discharges
