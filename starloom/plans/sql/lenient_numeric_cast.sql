-- uses star_views
SELECT source_file, source_line, source_row_id, customer_age, product_quantity, sale_customer_id, sale_seller_id, sale_product_id, sale_quantity, product_reviews, product_price, sale_total_price, product_weight, product_rating FROM typed
