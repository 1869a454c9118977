-- uses: customer_identity_clusters
SELECT DISTINCT ON (cluster_id) cluster_id, cluster_size, silver_customers.*
FROM customer_identity_clusters JOIN silver_customers ON cst_id = customer_id
ORDER BY cluster_id, cst_create_date DESC NULLS LAST, cst_id
