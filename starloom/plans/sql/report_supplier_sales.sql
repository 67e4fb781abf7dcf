-- uses star_views
SELECT * FROM supplier_mart
