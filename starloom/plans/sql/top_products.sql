-- uses star_views
SELECT * FROM product_mart WHERE sales_rank <= 10
