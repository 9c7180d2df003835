SELECT CAST(isodow(admission_date) AS INTEGER) AS weekday, CAST(count(*) AS BIGINT) AS admissions,
       CASE WHEN count(length_of_stay) > 0 THEN
         (sign(sum(length_of_stay)) * ((20 * abs(sum(length_of_stay)) + count(length_of_stay)) // (2 * count(length_of_stay))) / 10.0)
       END::DOUBLE AS avg_los
FROM discharges WHERE admission_date IS NOT NULL GROUP BY 1
