-- uses star_views
SELECT * FROM quality_mart WHERE highest_rating_rank <= 10
