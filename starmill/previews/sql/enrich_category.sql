-- uses: silver_products, silver_categories
SELECT * EXCLUDE (id)
FROM silver_products LEFT JOIN silver_categories ON upper(rtrim(id, ' ')) = upper(rtrim(cat_id, ' '))
