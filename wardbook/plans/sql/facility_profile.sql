WITH g AS (
  SELECT f.facility_id, f.facility_name, f.county_code, count(*) AS a,
         CAST(sum(d.total_charges) * 100 AS HUGEINT) AS cents, count(d.total_charges) AS cn,
         CAST(sum(d.length_of_stay) AS HUGEINT) AS days, count(d.length_of_stay) AS dn,
         count(*) FILTER (WHERE upper(d.payer) = 'MEDICARE') AS med
  FROM discharges d JOIN facilities f ON d.facility_id = f.facility_id GROUP BY ALL
)
SELECT facility_id, facility_name, county_code, CAST(a AS BIGINT) AS admissions,
       CASE WHEN cn > 0 THEN sign(cents) * ((2 * abs(cents) + cn) // (2 * cn)) / 100.0 END::DOUBLE AS avg_charges,
       CASE WHEN dn > 0 THEN sign(days) * ((20 * abs(days) + dn) // (2 * dn)) / 10.0 END::DOUBLE AS avg_los,
       ((20000 * med + a) // (2 * a)) / 100.0 AS medicare_pct,
       ((20000 * a + sum(a) OVER (PARTITION BY county_code)) // (2 * sum(a) OVER (PARTITION BY county_code))) / 100.0
         AS county_share_pct
FROM g
