-- uses star_views
SELECT * FROM quality_mart
