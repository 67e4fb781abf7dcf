-- uses star_views
, texts AS (FROM raw UNPIVOT INCLUDE NULLS (v FOR field IN (COLUMNS(* EXCLUDE (raw_sale_key, source_file, source_line))))),
as_text AS (SELECT raw_sale_key, CAST(COLUMNS(* EXCLUDE (raw_sale_key, source_file, source_line)) AS VARCHAR) FROM typed),
retyped AS (FROM as_text UNPIVOT INCLUDE NULLS (t FOR field IN (COLUMNS(* EXCLUDE (raw_sale_key))))),
counts AS (SELECT field, v, count(*) AS n FROM texts WHERE v IS NOT NULL GROUP BY ALL),
tops AS (SELECT field, v AS top_value, n AS top_count FROM counts QUALIFY row_number() OVER (PARTITION BY field ORDER BY n DESC, v) = 1),
files AS (SELECT field, count(*) AS empty_files FROM (SELECT field, source_file FROM texts GROUP BY ALL HAVING count(v) = 0) GROUP BY field)
SELECT field, count(v) AS filled, coalesce(any_value(empty_files), 0) AS empty_files, count(*) FILTER (v IS NOT NULL AND t IS NULL) AS untypable,
  count(DISTINCT v) AS distinct_values, any_value(top_value) AS top_value, coalesce(any_value(top_count), 0) AS top_count,
  CAST(min(length(v)) AS INTEGER) AS min_length, CAST(max(length(v)) AS INTEGER) AS max_length
FROM texts JOIN retyped USING (raw_sale_key, field) LEFT JOIN tops USING (field) LEFT JOIN files USING (field) GROUP BY field
