SELECT * FROM stg_discharges
