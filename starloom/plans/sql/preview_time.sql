-- uses star_views
SELECT * FROM time_mart ORDER BY month_start ASC NULLS FIRST LIMIT 10
