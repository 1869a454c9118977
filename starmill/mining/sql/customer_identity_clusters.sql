-- uses: match_similar_customers
WITH RECURSIVE links(one, other) AS (
    SELECT customer_a, customer_b FROM match_similar_customers
    UNION ALL
    SELECT customer_b, customer_a FROM match_similar_customers
    UNION ALL
    SELECT a.cst_id, b.cst_id
    FROM silver_customers a JOIN silver_customers b ON upper(rtrim(a.cst_key, ' ')) = upper(rtrim(b.cst_key, ' '))
    WHERE trim(a.cst_key, ' ') <> ''
),
reached(customer_id, relative_id) AS (
    SELECT cst_id, cst_id FROM silver_customers
    UNION
    SELECT customer_id, other FROM reached JOIN links ON one = relative_id
)
SELECT customer_id, min(relative_id) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY customer_id
