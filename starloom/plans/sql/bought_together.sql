-- uses star_views
, buyers AS (SELECT DISTINCT sale_product_id AS p, sale_customer_id AS c FROM typed WHERE sale_product_id IS NOT NULL AND sale_customer_id IS NOT NULL),
sizes AS (SELECT p, count(*) AS n FROM buyers GROUP BY p),
pairs AS (SELECT a.p, b.p AS q, count(*) AS common FROM buyers a JOIN buyers b ON a.c = b.c AND a.p <> b.p GROUP BY ALL),
compared AS (SELECT pairs.p, q, common, common / (x.n + y.n - common) AS similarity FROM pairs JOIN sizes x ON x.p = pairs.p JOIN sizes y ON y.p = q)
SELECT p AS product_id, CAST(row_number() OVER (PARTITION BY p ORDER BY similarity DESC, q) AS INTEGER) AS companion_rank, q AS companion_id, common AS common_buyers, similarity
FROM compared QUALIFY companion_rank <= 10
