-- uses: basket_items
WITH items AS (SELECT *, count(*) OVER (PARTITION BY product) AS baskets FROM basket_items)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS order_count,
    count(*) * (SELECT count(DISTINCT basket) FROM items) / (a.baskets * b.baskets) AS lift
FROM items a JOIN items b ON a.basket = b.basket AND a.product < b.product
GROUP BY a.product, b.product, a.baskets, b.baskets
HAVING order_count >= 3
