-- uses: silver_customers, silver_demographics, silver_locations
WITH held(number, system) AS (
    SELECT cst_key, 'crm' FROM silver_customers
    UNION ALL SELECT cid, 'demographics' FROM silver_demographics
    UNION ALL SELECT cid, 'locations' FROM silver_locations
),
counted AS (
    SELECT upper(rtrim(number, ' ')) AS customer_number, count(*) FILTER (system = 'crm') AS crm_rows,
        count(*) FILTER (system = 'demographics') AS demographic_rows,
        count(*) FILTER (system = 'locations') AS location_rows
    FROM held
    WHERE number IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN crm_rows = 0 THEN 'erp_only'
        WHEN crm_rows > 1 OR demographic_rows > 1 OR location_rows > 1 THEN 'repeated'
        ELSE 'incomplete'
    END AS finding
FROM counted
WHERE [crm_rows, demographic_rows, location_rows] <> [1, 1, 1]
