-- uses star_views
SELECT rating_sales_correlation FROM quality_corr
