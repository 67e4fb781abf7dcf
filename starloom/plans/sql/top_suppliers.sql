-- uses star_views
SELECT * FROM supplier_mart WHERE revenue_rank <= 5
