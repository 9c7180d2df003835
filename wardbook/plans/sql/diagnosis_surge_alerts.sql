-- Weekly admissions per diagnosis against the mean and spread of the eight weeks before; missing weeks count as 0.
WITH kept AS (
  SELECT *, row_number() OVER (PARTITION BY facility_id, admission_date, discharge_date, length_of_stay, age, age_group, gender,
    race_ethnicity, primary_diagnosis, payer, total_charges, source_row_id ORDER BY discharge_id) AS copy FROM discharges
), used AS (
  SELECT min(primary_diagnosis) OVER (PARTITION BY lower(strip_accents(primary_diagnosis))) AS dx, CAST(date_trunc('week', admission_date) AS DATE) AS w
  FROM kept WHERE (copy = 1 OR source_row_id IS NULL) AND admission_date IS NOT NULL AND primary_diagnosis IS NOT NULL
), weekly AS (SELECT dx, w, count(*) AS n FROM used GROUP BY dx, w),
before AS (
  SELECT a.dx, a.w, a.n, coalesce(sum(b.n), 0) AS s, coalesce(sum(b.n * b.n), 0) AS q, a.w - 56 >= (SELECT min(w) FROM weekly) AS known
  FROM weekly a LEFT JOIN weekly b ON b.dx = a.dx AND b.w BETWEEN a.w - 56 AND a.w - 7 GROUP BY a.dx, a.w, a.n
)
SELECT dx AS primary_diagnosis, w AS week_start, CAST(n AS BIGINT) AS admissions, CASE WHEN known THEN s / 8.0::DOUBLE END AS baseline_mean,
       known AND n >= 5 AND 8 * n > s AND (8 * n - s) * (8 * n - s) > 9 * (8 * q - s * s) AS alert
FROM before
