SELECT * FROM (VALUES
 ('counties', 'not_null:county_code', (SELECT count(*) FILTER (WHERE county_code IS NULL) FROM counties)),
 ('counties', 'not_null:county_name', (SELECT count(*) FILTER (WHERE county_name IS NULL) FROM counties)),
 ('counties', 'not_null:created_at', (SELECT count(*) FILTER (WHERE created_at IS NULL) FROM counties)),
 ('counties', 'max_length:county_code', (SELECT count(*) FILTER (WHERE length(county_code) > 10) FROM counties)),
 ('counties', 'max_length:county_name', (SELECT count(*) FILTER (WHERE length(county_name) > 100) FROM counties)),
 ('facilities', 'not_null:facility_id', (SELECT count(*) FILTER (WHERE facility_id IS NULL) FROM facilities)),
 ('facilities', 'not_null:facility_name', (SELECT count(*) FILTER (WHERE facility_name IS NULL) FROM facilities)),
 ('facilities', 'not_null:county_code', (SELECT count(*) FILTER (WHERE county_code IS NULL) FROM facilities)),
 ('facilities', 'not_null:created_at', (SELECT count(*) FILTER (WHERE created_at IS NULL) FROM facilities)),
 ('facilities', 'max_length:facility_code', (SELECT count(*) FILTER (WHERE length(facility_code) > 32) FROM facilities)),
 ('facilities', 'max_length:facility_name', (SELECT count(*) FILTER (WHERE length(facility_name) > 255) FROM facilities)),
 ('facilities', 'max_length:county_code', (SELECT count(*) FILTER (WHERE length(county_code) > 10) FROM facilities)),
 ('facilities', 'range:facility_id', (SELECT count(*) FILTER (WHERE facility_id < 0 OR facility_id > 4294967295) FROM facilities)),
 ('payers', 'not_null:payer_code', (SELECT count(*) FILTER (WHERE payer_code IS NULL) FROM payers)),
 ('payers', 'not_null:display_name', (SELECT count(*) FILTER (WHERE display_name IS NULL) FROM payers)),
 ('payers', 'not_null:created_at', (SELECT count(*) FILTER (WHERE created_at IS NULL) FROM payers)),
 ('payers', 'max_length:payer_code', (SELECT count(*) FILTER (WHERE length(payer_code) > 40) FROM payers)),
 ('payers', 'max_length:display_name', (SELECT count(*) FILTER (WHERE length(display_name) > 80) FROM payers)),
 ('discharges', 'not_null:discharge_id', (SELECT count(*) FILTER (WHERE discharge_id IS NULL) FROM discharges)),
 ('discharges', 'not_null:facility_id', (SELECT count(*) FILTER (WHERE facility_id IS NULL) FROM discharges)),
 ('discharges', 'not_null:created_at', (SELECT count(*) FILTER (WHERE created_at IS NULL) FROM discharges)),
 ('discharges', 'max_length:age_group', (SELECT count(*) FILTER (WHERE length(age_group) > 20) FROM discharges)),
 ('discharges', 'max_length:gender', (SELECT count(*) FILTER (WHERE length(gender) > 10) FROM discharges)),
 ('discharges', 'max_length:race_ethnicity', (SELECT count(*) FILTER (WHERE length(race_ethnicity) > 50) FROM discharges)),
 ('discharges', 'max_length:primary_diagnosis', (SELECT count(*) FILTER (WHERE length(primary_diagnosis) > 255) FROM discharges)),
 ('discharges', 'max_length:payer', (SELECT count(*) FILTER (WHERE length(payer) > 40) FROM discharges)),
 ('discharges', 'max_length:source_row_id', (SELECT count(*) FILTER (WHERE length(source_row_id) > 64) FROM discharges)),
 ('discharges', 'range:length_of_stay', (SELECT count(*) FILTER (WHERE length_of_stay < 0 OR length_of_stay > 65535) FROM discharges)),
 ('discharges', 'range:age', (SELECT count(*) FILTER (WHERE age < 0 OR age > 255) FROM discharges)),
 ('discharges', 'range:facility_id', (SELECT count(*) FILTER (WHERE facility_id < 0 OR facility_id > 4294967295) FROM discharges)),
 ('discharges', 'range:discharge_id', (SELECT count(*) FILTER (WHERE discharge_id < 0) FROM discharges))
) AS t(table_name, rule, violations)
