-- uses star_views
SELECT source_file, source_line, raw_sale_key FROM raw
