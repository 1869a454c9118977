SELECT prd_id, replace(p.prd_key[:5], '-', '_') AS cat_id, p.prd_key[7:] AS prd_key, prd_nm,
    prd_cost,
    coalesce(
        MAP {'M': 'Mountain', 'R': 'Road', 'S': 'Other Sales', 'T': 'Touring'}[upper(trim(p.prd_line, ' '))], 'n/a'
    ) AS prd_line,
    p.prd_start_dt::DATE AS prd_start_dt,
    lead(p.prd_start_dt::DATE) OVER (
        PARTITION BY upper(rtrim(p.prd_key, ' '))
        ORDER BY p.prd_start_dt NULLS FIRST, p.prd_id NULLS FIRST, p.prd_key NULLS FIRST, p.prd_nm NULLS FIRST,
            p.prd_cost NULLS FIRST, p.prd_line NULLS FIRST, p.prd_end_dt NULLS FIRST
    ) - 1 AS prd_end_dt
FROM crm_prd_info p
