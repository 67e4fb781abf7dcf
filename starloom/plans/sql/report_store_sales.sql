-- uses star_views
SELECT * FROM store_mart
