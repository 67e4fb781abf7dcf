-- uses star_views
SELECT month_start, avg_order_size FROM time_mart
