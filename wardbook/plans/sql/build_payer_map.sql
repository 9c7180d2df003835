WITH seed(raw_label, payer_code) AS (VALUES ('MEDICARE', 'Medicare'), ('MEDICAID', 'Medicaid'),
  ('COMMERCIAL', 'Commercial'), ('PRIVATE', 'Commercial'), ('BLUE CROSS', 'Commercial'), ('HMO', 'Commercial'),
  ('SELF PAY', 'Other'), ('SELF-PAY', 'Other'), ('OTHER', 'Other'), ('UNKNOWN', 'Unknown'))
SELECT raw_label, payer_code FROM seed
UNION ALL
SELECT DISTINCT upper(trim(payer_raw, ' ')), 'Other' FROM stg_discharges
WHERE nullif(trim(payer_raw, ' '), '') IS NOT NULL AND upper(trim(payer_raw, ' ')) NOT IN (SELECT raw_label FROM seed)
