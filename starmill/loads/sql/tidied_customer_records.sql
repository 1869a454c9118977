WITH records AS (
    SELECT *, NULL::TIMESTAMP AS delivered_at FROM crm_cust_info
    UNION ALL
    SELECT * FROM crm_cust_delta
)
SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
    CASE upper(trim(cst_marital_status, ' '))
        WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'n/a'
    END AS cst_marital_status,
    CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
    cst_create_date, delivered_at,
    row_number() OVER (
        PARTITION BY cst_id
        ORDER BY cst_create_date DESC NULLS LAST, delivered_at DESC NULLS LAST, r.cst_key NULLS FIRST,
            r.cst_firstname NULLS FIRST, r.cst_lastname NULLS FIRST, r.cst_marital_status NULLS FIRST,
            r.cst_gndr NULLS FIRST
    ) AS staleness
FROM records r
WHERE cst_id IS NOT NULL
