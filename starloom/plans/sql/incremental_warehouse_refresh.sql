-- uses star_views
SELECT 'report_product_sales' AS mart, product_bk AS entity, total_revenue AS revenue, order_count FROM product_mart LEFT JOIN dim_product USING (product_key)
UNION ALL SELECT 'report_customer_sales', customer_bk, total_spent, order_count FROM customer_mart LEFT JOIN dim_customer USING (customer_key)
UNION ALL SELECT 'report_store_sales', store_bk, total_revenue, order_count FROM store_mart LEFT JOIN dim_store USING (store_key)
UNION ALL SELECT 'report_supplier_sales', supplier_bk, total_revenue, order_count FROM supplier_mart LEFT JOIN dim_supplier USING (supplier_key)
UNION ALL SELECT 'report_time_sales', strftime(month_start, '%Y-%m-%d'), monthly_revenue, order_count FROM time_mart
