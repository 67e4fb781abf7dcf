-- uses star_views
SELECT * FROM sales
