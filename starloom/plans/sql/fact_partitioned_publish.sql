-- uses star_views
SELECT CASE WHEN date_key IS NULL THEN NULL ELSE printf('%04d-%02d', date_key // 10000, (date_key // 100) % 100) END AS month, CAST(count(*) AS BIGINT) AS "rows"
FROM fact GROUP BY 1
