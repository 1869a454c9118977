-- uses: silver_sales
WITH lines AS (
    SELECT *, sls_order_dt AS own,
        if(sls_ord_num IS NULL, NULL, min(sls_order_dt) OVER (PARTITION BY sls_ord_num)) AS shared
    FROM silver_sales
)
SELECT * EXCLUDE (own, shared) REPLACE (coalesce(own, shared) AS sls_order_dt),
    CASE WHEN own IS NOT NULL THEN 'own' WHEN shared IS NOT NULL THEN 'order' ELSE 'none' END AS date_source
FROM lines
