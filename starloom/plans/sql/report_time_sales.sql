-- uses star_views
SELECT * FROM time_mart
