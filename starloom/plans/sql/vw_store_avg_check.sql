-- uses star_views
SELECT store_key, store_name, avg_check FROM store_mart
