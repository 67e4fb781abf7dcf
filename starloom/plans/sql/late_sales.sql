-- uses star_views
SELECT CAST(date_trunc('month', l.landed) AS DATE) AS landing_month,
  CAST(count(*) AS BIGINT) AS records,
  CAST(count(*) FILTER (WHERE t.sale_date IS NULL) AS BIGINT) AS undated_records,
  CAST(count(*) FILTER (WHERE date_diff('day', t.sale_date, l.landed) > 90) AS BIGINT) AS late_records,
  CAST(count(*) FILTER (WHERE date_diff('day', t.sale_date, l.landed) < 0) AS BIGINT) AS future_dated_records,
  CAST(max(date_diff('day', t.sale_date, l.landed)) AS INTEGER) AS max_days_late
FROM typed t
LEFT JOIN (SELECT file_path, CAST(modified_at AS DATE) AS landed FROM landing_files) l ON l.file_path = t.source_file
GROUP BY 1
