-- uses star_views
, bought AS (
  SELECT sale_customer_id AS id, CAST(date_trunc('month', sale_date) AS DATE) AS month, sale_total_price AS paid
  FROM typed WHERE sale_customer_id IS NOT NULL AND sale_date IS NOT NULL
),
placed AS (SELECT *, min(month) OVER (PARTITION BY id) AS cohort_month FROM bought),
sizes AS (SELECT cohort_month, count(DISTINCT id) AS cohort_size FROM placed GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_after,
  CAST(any_value(cohort_size) AS BIGINT) AS cohort_size, CAST(count(DISTINCT id) AS BIGINT) AS customers,
  count(DISTINCT id) / any_value(cohort_size) AS retention,
  CAST(round(sum(CAST(paid AS DECIMAL(38,6))), 2) AS DOUBLE) AS revenue
FROM placed JOIN sizes USING (cohort_month) GROUP BY cohort_month, month
