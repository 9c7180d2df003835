SELECT payer_raw,
       CASE upper(strip_accents(trim(payer_raw, ' ')))
            WHEN 'MEDICARE' THEN 'Medicare' WHEN 'MEDICAID' THEN 'Medicaid'
            WHEN 'COMMERCIAL' THEN 'Commercial' WHEN 'PRIVATE' THEN 'Commercial'
            WHEN 'BLUE CROSS' THEN 'Commercial' WHEN 'HMO' THEN 'Commercial'
            WHEN 'SELF PAY' THEN 'Other' WHEN 'SELF-PAY' THEN 'Other' WHEN 'OTHER' THEN 'Other'
            WHEN 'UNKNOWN' THEN 'Unknown' ELSE 'Other' END AS payer
FROM stg_discharges
