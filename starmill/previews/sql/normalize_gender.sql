SELECT gen,
    CASE upper(trim(replace(gen, chr(13), ''), ' '))
        WHEN 'F' THEN 'Female' WHEN 'FEMALE' THEN 'Female' WHEN 'M' THEN 'Male' WHEN 'MALE' THEN 'Male' ELSE 'n/a'
    END AS cleaned
FROM erp_cust_az12
