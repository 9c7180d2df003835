WITH spelled AS (
  SELECT primary_diagnosis AS raw, lower(strip_accents(primary_diagnosis)) AS k, total_charges, length_of_stay
  FROM discharges WHERE primary_diagnosis IS NOT NULL
), g AS (
  SELECT min(raw) AS primary_diagnosis, count(*) AS admissions,
         CAST(sum(total_charges) * 100 AS HUGEINT) AS cents, count(total_charges) AS cn,
         CAST(sum(length_of_stay) AS HUGEINT) AS days, count(length_of_stay) AS dn,
         CAST(sum(total_charges) FILTER (WHERE length_of_stay IS NOT NULL) * 100 AS HUGEINT) AS bc,
         CAST(sum(length_of_stay) FILTER (WHERE total_charges IS NOT NULL) AS HUGEINT) AS bd
  FROM spelled GROUP BY k
), m AS (
  SELECT primary_diagnosis, admissions,
         CASE WHEN cn > 0 THEN sign(cents) * ((2 * abs(cents) + cn) // (2 * cn)) / 100.0 END::DOUBLE AS avg_charges,
         CASE WHEN dn > 0 THEN sign(days) * ((20 * abs(days) + dn) // (2 * dn)) / 10.0 END::DOUBLE AS avg_los,
         CASE WHEN bd > 0 THEN sign(bc) * ((2 * abs(bc) + bd) // (2 * bd)) / 100.0 END::DOUBLE AS charges_per_day
  FROM g
)
SELECT primary_diagnosis, CAST(admissions AS BIGINT) AS admissions, avg_charges, avg_los, charges_per_day,
       CAST(CASE WHEN avg_charges IS NOT NULL THEN rank() OVER (ORDER BY avg_charges DESC NULLS LAST) END AS INTEGER) AS charge_rank,
       CAST(CASE WHEN avg_los IS NOT NULL THEN rank() OVER (ORDER BY avg_los DESC NULLS LAST) END AS INTEGER) AS los_rank,
       admissions < 30 AS low_volume
FROM m
