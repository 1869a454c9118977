-- uses: silver_products, silver_categories
WITH used AS (
    SELECT upper(rtrim(cat_id, ' ')) AS category_id, count(*) AS products
    FROM silver_products
    WHERE prd_end_dt IS NULL AND cat_id IS NOT NULL
    GROUP BY ALL
),
listed AS (
    SELECT upper(rtrim(id, ' ')) AS category_id, count(*) AS entries
    FROM silver_categories
    WHERE id IS NOT NULL
    GROUP BY ALL
)
SELECT category_id, coalesce(products, 0) AS current_products, coalesce(entries, 0) AS category_rows,
    CASE WHEN entries IS NULL THEN 'missing' WHEN entries > 1 THEN 'repeated' ELSE 'unused' END AS finding
FROM used FULL JOIN listed USING (category_id)
WHERE entries IS DISTINCT FROM 1 OR products IS NULL
