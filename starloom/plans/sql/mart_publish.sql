-- uses star_views
SELECT 'report_product_sales' AS table_name, CAST(count(*) AS BIGINT) AS "rows" FROM product_mart
UNION ALL
SELECT 'report_customer_sales' AS table_name, CAST(count(*) AS BIGINT) AS "rows" FROM customer_mart
UNION ALL
SELECT 'report_time_sales' AS table_name, CAST(count(*) AS BIGINT) AS "rows" FROM time_mart
UNION ALL
SELECT 'report_store_sales' AS table_name, CAST(count(*) AS BIGINT) AS "rows" FROM store_mart
UNION ALL
SELECT 'report_supplier_sales' AS table_name, CAST(count(*) AS BIGINT) AS "rows" FROM supplier_mart
UNION ALL
SELECT 'report_product_quality' AS table_name, CAST(count(*) AS BIGINT) AS "rows" FROM quality_mart
