-- uses star_views
SELECT source_file, source_line, sale_date, product_release_date, product_expiry_date FROM typed
