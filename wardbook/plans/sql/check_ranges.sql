SELECT 'chk_age_range' AS rule, CAST(count(*) FILTER (WHERE age < 0 OR age > 120) AS BIGINT) AS violations FROM discharges
UNION ALL SELECT 'chk_los_nonneg', CAST(count(*) FILTER (WHERE length_of_stay < 0) AS BIGINT) FROM discharges
UNION ALL SELECT 'chk_charges_nonneg', CAST(count(*) FILTER (WHERE total_charges < 0) AS BIGINT) FROM discharges
