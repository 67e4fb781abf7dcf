-- uses star_views
SELECT year_number, month_number, month_start, monthly_revenue, yearly_revenue FROM time_mart
