-- uses star_views
SELECT * FROM product_mart
