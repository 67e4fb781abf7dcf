-- uses star_views
SELECT * FROM quality_mart ORDER BY review_count DESC NULLS LAST, product_key LIMIT 10
