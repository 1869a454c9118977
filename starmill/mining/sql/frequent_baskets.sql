-- uses: basket_items
WITH RECURSIVE held(basket, products, order_count) AS (
    SELECT basket, [product], 0::BIGINT FROM basket_items
    UNION ALL
    SELECT basket, list_append(products, product), count(*) OVER (PARTITION BY products, product) AS holders
    FROM held JOIN basket_items USING (basket)
    WHERE product > products[-1]
    QUALIFY holders >= greatest(10, (SELECT count(DISTINCT basket) / 10000 FROM basket_items))
)
SELECT DISTINCT products, len(products)::INT AS set_size, order_count,
    order_count / (SELECT count(DISTINCT basket) FROM basket_items) AS support
FROM held
WHERE len(products) > 1
