-- uses star_views
SELECT DISTINCT store_city, store_country, city_revenue, country_revenue FROM store_mart
