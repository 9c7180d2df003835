-- The fifty first diagnoses by admission rank; ties at the cut by diagnosis (binary, NULL first).
WITH spelled AS (
  SELECT primary_diagnosis AS raw, lower(strip_accents(primary_diagnosis)) AS k, total_charges, length_of_stay
  FROM discharges
), g AS (
  SELECT min(raw) AS primary_diagnosis, count(*) AS total_admissions,
         CAST(sum(total_charges) * 100 AS HUGEINT) AS cents, count(total_charges) AS cn,
         CAST(sum(length_of_stay) AS HUGEINT) AS days, count(length_of_stay) AS dn
  FROM spelled GROUP BY k
), ranked AS (
  SELECT primary_diagnosis, CAST(total_admissions AS BIGINT) AS total_admissions,
         CASE WHEN cn > 0 THEN sign(cents) * ((2 * abs(cents) + cn) // (2 * cn)) / 100.0 END::DOUBLE AS avg_charges,
         CASE WHEN dn > 0 THEN sign(days) * ((20 * abs(days) + dn) // (2 * dn)) / 10.0 END::DOUBLE AS avg_los,
         CAST(rank() OVER (ORDER BY total_admissions DESC) AS INTEGER) AS diagnosis_rank
  FROM g
)
SELECT * FROM ranked ORDER BY diagnosis_rank, primary_diagnosis NULLS FIRST LIMIT 50
