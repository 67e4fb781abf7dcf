-- uses star_views
SELECT DISTINCT customer_country, country_customer_count, country_total_spent FROM customer_mart
