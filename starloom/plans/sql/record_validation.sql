-- uses star_views
SELECT raw_sale_key, source_file, source_line, bad_fields FROM (
  SELECT r.raw_sale_key, r.source_file, r.source_line,
    list_filter([
    CASE WHEN r.customer_age IS NOT NULL AND t.customer_age IS NULL THEN 'customer_age' END,
    CASE WHEN r.product_expiry_date IS NOT NULL AND t.product_expiry_date IS NULL THEN 'product_expiry_date' END,
    CASE WHEN r.product_price IS NOT NULL AND t.product_price IS NULL THEN 'product_price' END,
    CASE WHEN r.product_quantity IS NOT NULL AND t.product_quantity IS NULL THEN 'product_quantity' END,
    CASE WHEN r.product_rating IS NOT NULL AND t.product_rating IS NULL THEN 'product_rating' END,
    CASE WHEN r.product_release_date IS NOT NULL AND t.product_release_date IS NULL THEN 'product_release_date' END,
    CASE WHEN r.product_reviews IS NOT NULL AND t.product_reviews IS NULL THEN 'product_reviews' END,
    CASE WHEN r.product_weight IS NOT NULL AND t.product_weight IS NULL THEN 'product_weight' END,
    CASE WHEN r.sale_customer_id IS NOT NULL AND t.sale_customer_id IS NULL THEN 'sale_customer_id' END,
    CASE WHEN r.sale_date IS NOT NULL AND t.sale_date IS NULL THEN 'sale_date' END,
    CASE WHEN r.sale_product_id IS NOT NULL AND t.sale_product_id IS NULL THEN 'sale_product_id' END,
    CASE WHEN r.sale_quantity IS NOT NULL AND t.sale_quantity IS NULL THEN 'sale_quantity' END,
    CASE WHEN r.sale_seller_id IS NOT NULL AND t.sale_seller_id IS NULL THEN 'sale_seller_id' END,
    CASE WHEN r.sale_total_price IS NOT NULL AND t.sale_total_price IS NULL THEN 'sale_total_price' END,
    CASE WHEN r.source_row_id IS NOT NULL AND t.source_row_id IS NULL THEN 'source_row_id' END
    ], lambda x: x IS NOT NULL) AS bad_fields
  FROM raw r JOIN typed t ON r.raw_sale_key = t.raw_sale_key
) WHERE len(bad_fields) > 0
