SELECT upper(trim(payer_raw, ' ')) AS raw_label, CAST(count(*) AS BIGINT) AS rows
FROM stg_discharges
WHERE nullif(trim(payer_raw, ' '), '') IS NOT NULL
  AND upper(trim(payer_raw, ' ')) NOT IN ('MEDICARE', 'MEDICAID', 'COMMERCIAL', 'PRIVATE', 'BLUE CROSS', 'HMO',
                                         'SELF PAY', 'SELF-PAY', 'OTHER', 'UNKNOWN')
GROUP BY 1
