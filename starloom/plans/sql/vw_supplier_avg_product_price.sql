-- uses star_views
SELECT supplier_key, supplier_name, avg_product_price FROM supplier_mart
