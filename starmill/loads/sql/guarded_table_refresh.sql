WITH offered AS (
    SELECT *, NULL::TIMESTAMP AS delivered_at FROM crm_cust_info
    UNION ALL
    SELECT * FROM crm_cust_delta
),
measured AS (
    SELECT delivered_at IS NULL AS at_start,
        greatest(
            0, length(cst_key), length(cst_firstname), length(cst_lastname),
            length(cst_marital_status), length(cst_gndr)
        ) <= 50 AS fits
    FROM offered
),
counts AS (
    SELECT count(*) AS everything, count(*) FILTER (fits) AS fitting, count(*) FILTER (fits AND at_start) AS starting
    FROM measured
)
SELECT 1 AS attempt, everything AS rows_offered, everything - fitting AS unfit_rows,
    if(fitting = everything, 'loaded', 'failed') AS status, if(fitting = everything, fitting, starting) AS rows_in_table
FROM counts
UNION ALL
SELECT 2, fitting, 0, 'loaded', fitting FROM counts
