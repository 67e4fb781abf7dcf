-- uses star_views
SELECT * FROM store_mart WHERE revenue_rank <= 5
