SELECT *, CAST(year(admission_date) AS INTEGER) AS admission_year FROM discharges
WHERE admission_date BETWEEN DATE '2022-01-01' AND DATE '2022-06-30'
