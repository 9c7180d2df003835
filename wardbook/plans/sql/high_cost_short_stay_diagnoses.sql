WITH spelled AS (
  SELECT primary_diagnosis AS raw, lower(strip_accents(primary_diagnosis)) AS k, total_charges, length_of_stay
  FROM discharges WHERE primary_diagnosis IS NOT NULL
), g AS (
  SELECT min(raw) AS primary_diagnosis, count(*) AS admissions,
         CAST(sum(total_charges) * 100 AS HUGEINT) AS cents, count(total_charges) AS cn,
         CAST(sum(length_of_stay) AS HUGEINT) AS days, count(length_of_stay) AS dn,
         avg(CAST(total_charges AS DECIMAL(38,10))) AS mc, avg(CAST(length_of_stay AS DOUBLE)) AS ml
  FROM spelled GROUP BY k
), c AS (SELECT * FROM g WHERE admissions >= 30 AND cn > 0 AND dn > 0),
r AS (SELECT *, rank() OVER (ORDER BY mc DESC) AS charge_rank, count(*) OVER () AS n,
             (SELECT median(ml) FROM c) AS med FROM c)
SELECT primary_diagnosis, CAST(admissions AS BIGINT) AS admissions,
       (sign(cents) * ((2 * abs(cents) + cn) // (2 * cn)) / 100.0)::DOUBLE AS avg_charges,
       (sign(days) * ((20 * abs(days) + dn) // (2 * dn)) / 10.0)::DOUBLE AS avg_los,
       CAST(charge_rank AS INTEGER) AS charge_rank
FROM r WHERE charge_rank <= ceil(n / 10.0) AND ml <= med
