-- uses star_views
SELECT product_key, product_name, avg_rating, total_reviews FROM product_mart
