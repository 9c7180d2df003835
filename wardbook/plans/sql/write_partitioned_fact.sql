SELECT *, CAST(year(admission_date) AS INTEGER) AS admission_year FROM discharges
