-- uses star_views
, seen AS (
  SELECT 'customer' AS entity, sale_customer_id AS source_id, customer_bk AS bk, sale_date, raw_sale_key FROM keyed
  UNION ALL SELECT 'seller', sale_seller_id, seller_bk, sale_date, raw_sale_key FROM keyed
  UNION ALL SELECT 'product', sale_product_id, product_bk, sale_date, raw_sale_key FROM keyed
),
daily AS (
  SELECT entity, source_id, sale_date, arg_max(bk, raw_sale_key) AS bk
  FROM seen WHERE source_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL
),
marked AS (SELECT *, lag(bk) OVER (PARTITION BY entity, source_id ORDER BY sale_date) AS before FROM daily)
SELECT entity, source_id, bk, sale_date AS valid_from,
  CAST(lead(sale_date) OVER (PARTITION BY entity, source_id ORDER BY sale_date) - 1 AS DATE) AS valid_to
FROM marked WHERE before IS DISTINCT FROM bk
