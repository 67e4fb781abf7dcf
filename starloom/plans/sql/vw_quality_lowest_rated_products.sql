-- uses star_views
SELECT * FROM quality_mart WHERE lowest_rating_rank <= 10
