-- uses star_views
SELECT * FROM customer_mart WHERE spending_rank <= 10
