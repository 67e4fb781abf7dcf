-- uses star_views
SELECT DISTINCT supplier_country, supplier_country_revenue FROM supplier_mart
