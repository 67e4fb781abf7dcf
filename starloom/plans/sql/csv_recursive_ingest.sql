SELECT l.file_path, CAST(coalesce(r.n, 0) AS BIGINT) AS records
FROM landing_files l
LEFT JOIN (SELECT source_file, count(*) AS n FROM (SELECT DISTINCT source_file, source_line FROM sale_records) GROUP BY source_file) r
  ON r.source_file = l.file_path
WHERE lower(l.file_path) LIKE '%.csv'
