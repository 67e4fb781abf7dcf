-- uses star_views
SELECT customer_key, customer_full_name, avg_check FROM customer_mart
