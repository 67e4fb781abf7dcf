-- uses star_views
SELECT 'customer' AS entity, sale_customer_id AS source_id, CAST(count(DISTINCT customer_key) AS BIGINT) AS versions, CAST(count(*) AS BIGINT) AS records
FROM fact WHERE sale_customer_id IS NOT NULL GROUP BY sale_customer_id HAVING count(DISTINCT customer_key) > 1
UNION ALL
SELECT 'seller' AS entity, sale_seller_id AS source_id, CAST(count(DISTINCT seller_key) AS BIGINT) AS versions, CAST(count(*) AS BIGINT) AS records
FROM fact WHERE sale_seller_id IS NOT NULL GROUP BY sale_seller_id HAVING count(DISTINCT seller_key) > 1
UNION ALL
SELECT 'product' AS entity, sale_product_id AS source_id, CAST(count(DISTINCT product_key) AS BIGINT) AS versions, CAST(count(*) AS BIGINT) AS records
FROM fact WHERE sale_product_id IS NOT NULL GROUP BY sale_product_id HAVING count(DISTINCT product_key) > 1
