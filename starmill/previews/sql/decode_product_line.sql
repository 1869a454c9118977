SELECT prd_line,
    coalesce(
        MAP {'M': 'Mountain', 'R': 'Road', 'S': 'Other Sales', 'T': 'Touring'}[upper(trim(prd_line, ' '))], 'n/a'
    ) AS cleaned
FROM crm_prd_info
