-- uses star_views
SELECT DISTINCT product_category, category_revenue FROM product_mart
