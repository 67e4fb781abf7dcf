-- uses star_views
SELECT month_start, monthly_revenue, previous_month_revenue, previous_year_same_month_revenue FROM time_mart
