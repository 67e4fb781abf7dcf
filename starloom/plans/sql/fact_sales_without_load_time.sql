-- uses star_views
SELECT fact_sale_key, raw_sale_key, source_row_id, sale_customer_id, sale_seller_id, sale_product_id,
  customer_key, seller_key, product_key, store_key, supplier_key, date_key, sale_quantity, sale_total_price,
  CAST(NULL AS TIMESTAMP) AS loaded_at
FROM fact
