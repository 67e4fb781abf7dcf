-- uses star_views
SELECT * FROM customer_mart
