SELECT if(length(rtrim(cid, ' ')) > 10, trim(cid, ' ')[4:], cid) AS cid,
    if(bdate > DATE '2025-01-01', NULL, bdate) AS bdate,
    CASE upper(trim(replace(gen, chr(13), ''), ' '))
        WHEN 'F' THEN 'Female' WHEN 'FEMALE' THEN 'Female' WHEN 'M' THEN 'Male' WHEN 'MALE' THEN 'Male' ELSE 'n/a'
    END AS gen
FROM erp_cust_az12
