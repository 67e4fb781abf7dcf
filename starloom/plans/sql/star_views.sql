-- Shared views of the DuckDB twins: the warehouse rules restated in SQL.
WITH
lines AS (
  SELECT DISTINCT source_file, source_line, id AS source_row_id, customer_first_name, customer_last_name, customer_age, customer_email, customer_country, customer_postal_code, customer_pet_type, customer_pet_name, customer_pet_breed, seller_first_name, seller_last_name, seller_email, seller_country, seller_postal_code, product_name, product_category, product_price, product_quantity, sale_date, sale_customer_id, sale_seller_id, sale_product_id, sale_quantity, sale_total_price, store_name, store_location, store_city, store_state, store_country, store_phone, store_email, pet_category, product_weight, product_color, product_size, product_brand, product_material, product_description, product_rating, product_reviews, product_release_date, product_expiry_date, supplier_name, supplier_contact, supplier_email, supplier_phone, supplier_address, supplier_city, supplier_country
  FROM sale_records
  WHERE lower(source_file) LIKE '%.csv'
),
cleaned AS (
  SELECT source_file, source_line,
    nullif(trim(source_row_id, ' '), '') AS source_row_id,
    nullif(trim(customer_first_name, ' '), '') AS customer_first_name,
    nullif(trim(customer_last_name, ' '), '') AS customer_last_name,
    nullif(trim(customer_age, ' '), '') AS customer_age,
    nullif(trim(customer_email, ' '), '') AS customer_email,
    nullif(trim(customer_country, ' '), '') AS customer_country,
    nullif(trim(customer_postal_code, ' '), '') AS customer_postal_code,
    nullif(trim(customer_pet_type, ' '), '') AS customer_pet_type,
    nullif(trim(customer_pet_name, ' '), '') AS customer_pet_name,
    nullif(trim(customer_pet_breed, ' '), '') AS customer_pet_breed,
    nullif(trim(seller_first_name, ' '), '') AS seller_first_name,
    nullif(trim(seller_last_name, ' '), '') AS seller_last_name,
    nullif(trim(seller_email, ' '), '') AS seller_email,
    nullif(trim(seller_country, ' '), '') AS seller_country,
    nullif(trim(seller_postal_code, ' '), '') AS seller_postal_code,
    nullif(trim(product_name, ' '), '') AS product_name,
    nullif(trim(product_category, ' '), '') AS product_category,
    nullif(trim(product_price, ' '), '') AS product_price,
    nullif(trim(product_quantity, ' '), '') AS product_quantity,
    nullif(trim(sale_date, ' '), '') AS sale_date,
    nullif(trim(sale_customer_id, ' '), '') AS sale_customer_id,
    nullif(trim(sale_seller_id, ' '), '') AS sale_seller_id,
    nullif(trim(sale_product_id, ' '), '') AS sale_product_id,
    nullif(trim(sale_quantity, ' '), '') AS sale_quantity,
    nullif(trim(sale_total_price, ' '), '') AS sale_total_price,
    nullif(trim(store_name, ' '), '') AS store_name,
    nullif(trim(store_location, ' '), '') AS store_location,
    nullif(trim(store_city, ' '), '') AS store_city,
    nullif(trim(store_state, ' '), '') AS store_state,
    nullif(trim(store_country, ' '), '') AS store_country,
    nullif(trim(store_phone, ' '), '') AS store_phone,
    nullif(trim(store_email, ' '), '') AS store_email,
    nullif(trim(pet_category, ' '), '') AS pet_category,
    nullif(trim(product_weight, ' '), '') AS product_weight,
    nullif(trim(product_color, ' '), '') AS product_color,
    nullif(trim(product_size, ' '), '') AS product_size,
    nullif(trim(product_brand, ' '), '') AS product_brand,
    nullif(trim(product_material, ' '), '') AS product_material,
    nullif(trim(product_description, ' '), '') AS product_description,
    nullif(trim(product_rating, ' '), '') AS product_rating,
    nullif(trim(product_reviews, ' '), '') AS product_reviews,
    nullif(trim(product_release_date, ' '), '') AS product_release_date,
    nullif(trim(product_expiry_date, ' '), '') AS product_expiry_date,
    nullif(trim(supplier_name, ' '), '') AS supplier_name,
    nullif(trim(supplier_contact, ' '), '') AS supplier_contact,
    nullif(trim(supplier_email, ' '), '') AS supplier_email,
    nullif(trim(supplier_phone, ' '), '') AS supplier_phone,
    nullif(trim(supplier_address, ' '), '') AS supplier_address,
    nullif(trim(supplier_city, ' '), '') AS supplier_city,
    nullif(trim(supplier_country, ' '), '') AS supplier_country
  FROM lines
),
raw AS (
  SELECT CAST(row_number() OVER (ORDER BY source_file, source_line) AS BIGINT) AS raw_sale_key, *
  FROM cleaned
),
typed AS (
  SELECT raw_sale_key, source_file, source_line,
    CASE WHEN regexp_full_match(source_row_id, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(source_row_id, '^[\x00-\x20\x7f]*([+-]?)', 1) || coalesce(nullif(regexp_extract(source_row_id, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS source_row_id,
    customer_first_name AS customer_first_name,
    customer_last_name AS customer_last_name,
    CASE WHEN regexp_full_match(customer_age, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(customer_age, '^[\x00-\x20\x7f]*([+-]?)', 1) || coalesce(nullif(regexp_extract(customer_age, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS customer_age,
    customer_email AS customer_email,
    customer_country AS customer_country,
    customer_postal_code AS customer_postal_code,
    customer_pet_type AS customer_pet_type,
    customer_pet_name AS customer_pet_name,
    customer_pet_breed AS customer_pet_breed,
    seller_first_name AS seller_first_name,
    seller_last_name AS seller_last_name,
    seller_email AS seller_email,
    seller_country AS seller_country,
    seller_postal_code AS seller_postal_code,
    product_name AS product_name,
    product_category AS product_category,
    CASE WHEN regexp_full_match(product_price, '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(product_price, '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) WHEN lower(regexp_replace(product_price, '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g')) IN ('nan', '+nan', '-nan') THEN CAST('NaN' AS DOUBLE) WHEN lower(regexp_replace(product_price, '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g')) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN lower(regexp_replace(product_price, '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g')) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) END AS product_price,
    CASE WHEN regexp_full_match(product_quantity, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(product_quantity, '^[\x00-\x20\x7f]*([+-]?)', 1) || coalesce(nullif(regexp_extract(product_quantity, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS product_quantity,
    CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END AS sale_date,
    CASE WHEN regexp_full_match(sale_customer_id, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(sale_customer_id, '^[\x00-\x20\x7f]*([+-]?)', 1) || coalesce(nullif(regexp_extract(sale_customer_id, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS sale_customer_id,
    CASE WHEN regexp_full_match(sale_seller_id, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(sale_seller_id, '^[\x00-\x20\x7f]*([+-]?)', 1) || coalesce(nullif(regexp_extract(sale_seller_id, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS sale_seller_id,
    CASE WHEN regexp_full_match(sale_product_id, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(sale_product_id, '^[\x00-\x20\x7f]*([+-]?)', 1) || coalesce(nullif(regexp_extract(sale_product_id, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS sale_product_id,
    CASE WHEN regexp_full_match(sale_quantity, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(sale_quantity, '^[\x00-\x20\x7f]*([+-]?)', 1) || coalesce(nullif(regexp_extract(sale_quantity, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS sale_quantity,
    CASE WHEN regexp_full_match(sale_total_price, '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(sale_total_price, '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) WHEN lower(regexp_replace(sale_total_price, '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g')) IN ('nan', '+nan', '-nan') THEN CAST('NaN' AS DOUBLE) WHEN lower(regexp_replace(sale_total_price, '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g')) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN lower(regexp_replace(sale_total_price, '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g')) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) END AS sale_total_price,
    store_name AS store_name,
    store_location AS store_location,
    store_city AS store_city,
    store_state AS store_state,
    store_country AS store_country,
    store_phone AS store_phone,
    store_email AS store_email,
    pet_category AS pet_category,
    CASE WHEN regexp_full_match(product_weight, '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(product_weight, '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) WHEN lower(regexp_replace(product_weight, '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g')) IN ('nan', '+nan', '-nan') THEN CAST('NaN' AS DOUBLE) WHEN lower(regexp_replace(product_weight, '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g')) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN lower(regexp_replace(product_weight, '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g')) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) END AS product_weight,
    product_color AS product_color,
    product_size AS product_size,
    product_brand AS product_brand,
    product_material AS product_material,
    product_description AS product_description,
    CASE WHEN regexp_full_match(product_rating, '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(product_rating, '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) WHEN lower(regexp_replace(product_rating, '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g')) IN ('nan', '+nan', '-nan') THEN CAST('NaN' AS DOUBLE) WHEN lower(regexp_replace(product_rating, '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g')) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN lower(regexp_replace(product_rating, '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g')) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) END AS product_rating,
    CASE WHEN regexp_full_match(product_reviews, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(product_reviews, '^[\x00-\x20\x7f]*([+-]?)', 1) || coalesce(nullif(regexp_extract(product_reviews, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS product_reviews,
    CASE WHEN regexp_full_match(product_release_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(product_release_date, '%m/%d/%Y') AS DATE) END AS product_release_date,
    CASE WHEN regexp_full_match(product_expiry_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(product_expiry_date, '%m/%d/%Y') AS DATE) END AS product_expiry_date,
    supplier_name AS supplier_name,
    supplier_contact AS supplier_contact,
    supplier_email AS supplier_email,
    supplier_phone AS supplier_phone,
    supplier_address AS supplier_address,
    supplier_city AS supplier_city,
    supplier_country AS supplier_country
  FROM raw
),
keyed AS (
  SELECT *,
    sha256(concat_ws('||', coalesce(CAST(customer_first_name AS VARCHAR), '__NULL__'), coalesce(CAST(customer_last_name AS VARCHAR), '__NULL__'), coalesce(CAST(customer_age AS VARCHAR), '__NULL__'), coalesce(CAST(customer_email AS VARCHAR), '__NULL__'), coalesce(CAST(customer_country AS VARCHAR), '__NULL__'), coalesce(CAST(customer_postal_code AS VARCHAR), '__NULL__'), coalesce(CAST(customer_pet_type AS VARCHAR), '__NULL__'), coalesce(CAST(customer_pet_name AS VARCHAR), '__NULL__'), coalesce(CAST(customer_pet_breed AS VARCHAR), '__NULL__'))) AS customer_bk,
    sha256(concat_ws('||', coalesce(CAST(seller_first_name AS VARCHAR), '__NULL__'), coalesce(CAST(seller_last_name AS VARCHAR), '__NULL__'), coalesce(CAST(seller_email AS VARCHAR), '__NULL__'), coalesce(CAST(seller_country AS VARCHAR), '__NULL__'), coalesce(CAST(seller_postal_code AS VARCHAR), '__NULL__'))) AS seller_bk,
    sha256(concat_ws('||', coalesce(CAST(product_name AS VARCHAR), '__NULL__'), coalesce(CAST(product_category AS VARCHAR), '__NULL__'), coalesce(CAST(product_price AS VARCHAR), '__NULL__'), coalesce(CAST(product_quantity AS VARCHAR), '__NULL__'), coalesce(CAST(pet_category AS VARCHAR), '__NULL__'), coalesce(CAST(product_weight AS VARCHAR), '__NULL__'), coalesce(CAST(product_color AS VARCHAR), '__NULL__'), coalesce(CAST(product_size AS VARCHAR), '__NULL__'), coalesce(CAST(product_brand AS VARCHAR), '__NULL__'), coalesce(CAST(product_material AS VARCHAR), '__NULL__'), coalesce(CAST(product_description AS VARCHAR), '__NULL__'), coalesce(CAST(product_rating AS VARCHAR), '__NULL__'), coalesce(CAST(product_reviews AS VARCHAR), '__NULL__'), coalesce(CAST(product_release_date AS VARCHAR), '__NULL__'), coalesce(CAST(product_expiry_date AS VARCHAR), '__NULL__'))) AS product_bk,
    sha256(concat_ws('||', coalesce(CAST(store_name AS VARCHAR), '__NULL__'), coalesce(CAST(store_location AS VARCHAR), '__NULL__'), coalesce(CAST(store_city AS VARCHAR), '__NULL__'), coalesce(CAST(store_state AS VARCHAR), '__NULL__'), coalesce(CAST(store_country AS VARCHAR), '__NULL__'), coalesce(CAST(store_phone AS VARCHAR), '__NULL__'), coalesce(CAST(store_email AS VARCHAR), '__NULL__'))) AS store_bk,
    sha256(concat_ws('||', coalesce(CAST(supplier_name AS VARCHAR), '__NULL__'), coalesce(CAST(supplier_contact AS VARCHAR), '__NULL__'), coalesce(CAST(supplier_email AS VARCHAR), '__NULL__'), coalesce(CAST(supplier_phone AS VARCHAR), '__NULL__'), coalesce(CAST(supplier_address AS VARCHAR), '__NULL__'), coalesce(CAST(supplier_city AS VARCHAR), '__NULL__'), coalesce(CAST(supplier_country AS VARCHAR), '__NULL__'))) AS supplier_bk
  FROM typed
),
dim_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_bk) AS BIGINT) AS customer_key, customer_first_name, customer_last_name, customer_age, customer_email, customer_country, customer_postal_code, customer_pet_type, customer_pet_name, customer_pet_breed, customer_bk
  FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_bk ORDER BY customer_first_name ASC NULLS FIRST, customer_last_name ASC NULLS FIRST, customer_age ASC NULLS FIRST, customer_email ASC NULLS FIRST, customer_country ASC NULLS FIRST, customer_postal_code ASC NULLS FIRST, customer_pet_type ASC NULLS FIRST, customer_pet_name ASC NULLS FIRST, customer_pet_breed ASC NULLS FIRST) AS survivor
    FROM (SELECT DISTINCT customer_bk, customer_first_name, customer_last_name, customer_age, customer_email, customer_country, customer_postal_code, customer_pet_type, customer_pet_name, customer_pet_breed FROM keyed)
  )
  WHERE survivor = 1
),
dim_seller AS (
  SELECT CAST(row_number() OVER (ORDER BY seller_bk) AS BIGINT) AS seller_key, seller_first_name, seller_last_name, seller_email, seller_country, seller_postal_code, seller_bk
  FROM (
    SELECT *, row_number() OVER (PARTITION BY seller_bk ORDER BY seller_first_name ASC NULLS FIRST, seller_last_name ASC NULLS FIRST, seller_email ASC NULLS FIRST, seller_country ASC NULLS FIRST, seller_postal_code ASC NULLS FIRST) AS survivor
    FROM (SELECT DISTINCT seller_bk, seller_first_name, seller_last_name, seller_email, seller_country, seller_postal_code FROM keyed)
  )
  WHERE survivor = 1
),
dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY product_bk) AS BIGINT) AS product_key, product_name, product_category, product_price, product_quantity, pet_category, product_weight, product_color, product_size, product_brand, product_material, product_description, product_rating, product_reviews, product_release_date, product_expiry_date, product_bk
  FROM (
    SELECT *, row_number() OVER (PARTITION BY product_bk ORDER BY product_name ASC NULLS FIRST, product_category ASC NULLS FIRST, product_price ASC NULLS FIRST, product_quantity ASC NULLS FIRST, pet_category ASC NULLS FIRST, product_weight ASC NULLS FIRST, product_color ASC NULLS FIRST, product_size ASC NULLS FIRST, product_brand ASC NULLS FIRST, product_material ASC NULLS FIRST, product_description ASC NULLS FIRST, product_rating ASC NULLS FIRST, product_reviews ASC NULLS FIRST, product_release_date ASC NULLS FIRST, product_expiry_date ASC NULLS FIRST) AS survivor
    FROM (SELECT DISTINCT product_bk, product_name, product_category, product_price, product_quantity, pet_category, product_weight, product_color, product_size, product_brand, product_material, product_description, product_rating, product_reviews, product_release_date, product_expiry_date FROM keyed)
  )
  WHERE survivor = 1
),
dim_store AS (
  SELECT CAST(row_number() OVER (ORDER BY store_bk) AS BIGINT) AS store_key, store_name, store_location, store_city, store_state, store_country, store_phone, store_email, store_bk
  FROM (
    SELECT *, row_number() OVER (PARTITION BY store_bk ORDER BY store_name ASC NULLS FIRST, store_location ASC NULLS FIRST, store_city ASC NULLS FIRST, store_state ASC NULLS FIRST, store_country ASC NULLS FIRST, store_phone ASC NULLS FIRST, store_email ASC NULLS FIRST) AS survivor
    FROM (SELECT DISTINCT store_bk, store_name, store_location, store_city, store_state, store_country, store_phone, store_email FROM keyed)
  )
  WHERE survivor = 1
),
dim_supplier AS (
  SELECT CAST(row_number() OVER (ORDER BY supplier_bk) AS BIGINT) AS supplier_key, supplier_name, supplier_contact, supplier_email, supplier_phone, supplier_address, supplier_city, supplier_country, supplier_bk
  FROM (
    SELECT *, row_number() OVER (PARTITION BY supplier_bk ORDER BY supplier_name ASC NULLS FIRST, supplier_contact ASC NULLS FIRST, supplier_email ASC NULLS FIRST, supplier_phone ASC NULLS FIRST, supplier_address ASC NULLS FIRST, supplier_city ASC NULLS FIRST, supplier_country ASC NULLS FIRST) AS survivor
    FROM (SELECT DISTINCT supplier_bk, supplier_name, supplier_contact, supplier_email, supplier_phone, supplier_address, supplier_city, supplier_country FROM keyed)
  )
  WHERE survivor = 1
),
dim_date AS (
  SELECT
    CAST(year(sale_date) * 10000 + month(sale_date) * 100 + day(sale_date) AS INTEGER) AS date_key,
    sale_date,
    CAST(day(sale_date) AS INTEGER) AS day_of_month,
    CAST(month(sale_date) AS INTEGER) AS month_number,
    monthname(sale_date) AS month_name,
    CAST(quarter(sale_date) AS INTEGER) AS quarter_number,
    CAST(year(sale_date) AS INTEGER) AS year_number,
    CAST(weekofyear(sale_date) AS INTEGER) AS week_of_year
  FROM (SELECT DISTINCT sale_date FROM keyed WHERE sale_date IS NOT NULL)
),
fact AS (
  SELECT raw_sale_key AS fact_sale_key, raw_sale_key, source_row_id, sale_customer_id, sale_seller_id, sale_product_id,
    customer_key, seller_key, product_key, store_key, supplier_key,
    CAST(year(sale_date) * 10000 + month(sale_date) * 100 + day(sale_date) AS INTEGER) AS date_key,
    sale_quantity, sale_total_price
  FROM keyed
  LEFT JOIN dim_customer USING (customer_bk)
  LEFT JOIN dim_seller USING (seller_bk)
  LEFT JOIN dim_product USING (product_bk)
  LEFT JOIN dim_store USING (store_bk)
  LEFT JOIN dim_supplier USING (supplier_bk)
),
sales AS (
  SELECT f.fact_sale_key, dd.sale_date, dd.year_number, dd.month_number,
    f.customer_key, c.customer_first_name, c.customer_last_name, c.customer_email, c.customer_country,
    f.product_key, p.product_name, p.product_category, p.product_price, p.product_rating, p.product_reviews,
    f.store_key, s.store_name, s.store_city, s.store_country,
    f.supplier_key, u.supplier_name, u.supplier_country,
    f.sale_quantity, f.sale_total_price
  FROM fact f
  LEFT JOIN dim_date dd ON f.date_key = dd.date_key
  LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
  LEFT JOIN dim_product p ON f.product_key = p.product_key
  LEFT JOIN dim_store s ON f.store_key = s.store_key
  LEFT JOIN dim_supplier u ON f.supplier_key = u.supplier_key
),
product_base AS (
  SELECT product_key, any_value(product_name) AS product_name, any_value(product_category) AS product_category,
    CAST(sum(sale_quantity) AS BIGINT) AS total_units_sold,
    round(sum(CAST(sale_total_price AS DECIMAL(38,6))), 2) AS revenue,
    CAST(count(*) AS BIGINT) AS order_count,
    CASE WHEN count(CAST(product_rating AS DECIMAL(38,6))) > 0 AND sum(CAST(product_rating AS DECIMAL(38,6))) IS NOT NULL THEN CAST(sign(sum(CAST(product_rating AS DECIMAL(38,6)))) * ((2 * abs(CAST(sum(CAST(product_rating AS DECIMAL(38,6))) * 1000000 AS HUGEINT)) + 10000 * count(CAST(product_rating AS DECIMAL(38,6)))) // (20000 * count(CAST(product_rating AS DECIMAL(38,6))))) AS DOUBLE) / 100 END AS avg_rating,
    CAST(sum(product_reviews) AS BIGINT) AS total_reviews
  FROM sales GROUP BY product_key
),
product_mart AS (
  SELECT product_key, product_name, product_category, total_units_sold,
    CAST(revenue AS DOUBLE) AS total_revenue, order_count,
    CAST(row_number() OVER (ORDER BY total_units_sold DESC NULLS LAST, revenue DESC NULLS LAST, product_key) AS BIGINT) AS sales_rank,
    CAST(round(sum(revenue) OVER (PARTITION BY product_category), 2) AS DOUBLE) AS category_revenue,
    avg_rating, total_reviews
  FROM product_base
),
customer_base AS (
  SELECT customer_key,
    trim(concat_ws(' ', any_value(customer_first_name), any_value(customer_last_name)), ' ') AS customer_full_name,
    any_value(customer_email) AS customer_email, any_value(customer_country) AS customer_country,
    round(sum(CAST(sale_total_price AS DECIMAL(38,6))), 2) AS spent,
    CAST(count(*) AS BIGINT) AS order_count,
    CASE WHEN count(CAST(sale_total_price AS DECIMAL(38,6))) > 0 AND sum(CAST(sale_total_price AS DECIMAL(38,6))) IS NOT NULL THEN CAST(sign(sum(CAST(sale_total_price AS DECIMAL(38,6)))) * ((2 * abs(CAST(sum(CAST(sale_total_price AS DECIMAL(38,6))) * 1000000 AS HUGEINT)) + 10000 * count(CAST(sale_total_price AS DECIMAL(38,6)))) // (20000 * count(CAST(sale_total_price AS DECIMAL(38,6))))) AS DOUBLE) / 100 END AS avg_check
  FROM sales GROUP BY customer_key
),
customer_mart AS (
  SELECT customer_key, customer_full_name, customer_email, customer_country,
    CAST(spent AS DOUBLE) AS total_spent, order_count, avg_check,
    CAST(row_number() OVER (ORDER BY spent DESC NULLS LAST, customer_key) AS BIGINT) AS spending_rank,
    CAST(count(*) OVER (PARTITION BY customer_country) AS BIGINT) AS country_customer_count,
    CAST(round(sum(spent) OVER (PARTITION BY customer_country), 2) AS DOUBLE) AS country_total_spent
  FROM customer_base
),
time_base AS (
  SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month_start,
    round(sum(CAST(sale_total_price AS DECIMAL(38,6))), 2) AS monthly,
    CASE WHEN count(CAST(sale_total_price AS DECIMAL(38,6))) > 0 AND sum(CAST(sale_total_price AS DECIMAL(38,6))) IS NOT NULL THEN CAST(sign(sum(CAST(sale_total_price AS DECIMAL(38,6)))) * ((2 * abs(CAST(sum(CAST(sale_total_price AS DECIMAL(38,6))) * 1000000 AS HUGEINT)) + 10000 * count(CAST(sale_total_price AS DECIMAL(38,6)))) // (20000 * count(CAST(sale_total_price AS DECIMAL(38,6))))) AS DOUBLE) / 100 END AS avg_order_size,
    CAST(count(*) AS BIGINT) AS order_count
  FROM sales GROUP BY 1
),
time_mart AS (
  SELECT CAST(year(month_start) AS BIGINT) AS year_number, CAST(month(month_start) AS BIGINT) AS month_number, month_start,
    CAST(monthly AS DOUBLE) AS monthly_revenue,
    CAST(round(sum(monthly) OVER (PARTITION BY year(month_start)), 2) AS DOUBLE) AS yearly_revenue,
    CAST(lag(monthly) OVER (ORDER BY month_start ASC NULLS FIRST) AS DOUBLE) AS previous_month_revenue,
    CAST(lag(monthly) OVER (PARTITION BY month(month_start) ORDER BY year(month_start)) AS DOUBLE) AS previous_year_same_month_revenue,
    avg_order_size, order_count
  FROM time_base
),
store_base AS (
  SELECT store_key, any_value(store_name) AS store_name, any_value(store_city) AS store_city, any_value(store_country) AS store_country,
    round(sum(CAST(sale_total_price AS DECIMAL(38,6))), 2) AS revenue,
    CAST(count(*) AS BIGINT) AS order_count,
    CASE WHEN count(CAST(sale_total_price AS DECIMAL(38,6))) > 0 AND sum(CAST(sale_total_price AS DECIMAL(38,6))) IS NOT NULL THEN CAST(sign(sum(CAST(sale_total_price AS DECIMAL(38,6)))) * ((2 * abs(CAST(sum(CAST(sale_total_price AS DECIMAL(38,6))) * 1000000 AS HUGEINT)) + 10000 * count(CAST(sale_total_price AS DECIMAL(38,6)))) // (20000 * count(CAST(sale_total_price AS DECIMAL(38,6))))) AS DOUBLE) / 100 END AS avg_check
  FROM sales GROUP BY store_key
),
store_mart AS (
  SELECT store_key, store_name, store_city, store_country, CAST(revenue AS DOUBLE) AS total_revenue, order_count, avg_check,
    CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, store_key) AS BIGINT) AS revenue_rank,
    CAST(round(sum(revenue) OVER (PARTITION BY store_city, store_country), 2) AS DOUBLE) AS city_revenue,
    CAST(round(sum(revenue) OVER (PARTITION BY store_country), 2) AS DOUBLE) AS country_revenue
  FROM store_base
),
supplier_base AS (
  SELECT supplier_key, any_value(supplier_name) AS supplier_name, any_value(supplier_country) AS supplier_country,
    round(sum(CAST(sale_total_price AS DECIMAL(38,6))), 2) AS revenue,
    CAST(sum(sale_quantity) AS BIGINT) AS total_units_sold,
    CASE WHEN count(CAST(product_price AS DECIMAL(38,6))) > 0 AND sum(CAST(product_price AS DECIMAL(38,6))) IS NOT NULL THEN CAST(sign(sum(CAST(product_price AS DECIMAL(38,6)))) * ((2 * abs(CAST(sum(CAST(product_price AS DECIMAL(38,6))) * 1000000 AS HUGEINT)) + 10000 * count(CAST(product_price AS DECIMAL(38,6)))) // (20000 * count(CAST(product_price AS DECIMAL(38,6))))) AS DOUBLE) / 100 END AS avg_product_price,
    CAST(count(*) AS BIGINT) AS order_count
  FROM sales GROUP BY supplier_key
),
supplier_mart AS (
  SELECT supplier_key, supplier_name, supplier_country, CAST(revenue AS DOUBLE) AS total_revenue, total_units_sold,
    avg_product_price, order_count,
    CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, supplier_key) AS BIGINT) AS revenue_rank,
    CAST(round(sum(revenue) OVER (PARTITION BY supplier_country), 2) AS DOUBLE) AS supplier_country_revenue
  FROM supplier_base
),
quality_base AS (
  SELECT product_key, product_name, product_category, avg_rating, total_reviews AS review_count, total_units_sold
  FROM product_base
),
quality_corr AS (
  SELECT coalesce(CASE WHEN regr_sxx(total_units_sold, avg_rating) > 0 AND regr_syy(total_units_sold, avg_rating) > 0
      THEN regr_sxy(total_units_sold, avg_rating) / sqrt(regr_sxx(total_units_sold, avg_rating) * regr_syy(total_units_sold, avg_rating)) END, 0.0)
    AS rating_sales_correlation
  FROM quality_base
),
quality_mart AS (
  SELECT product_key, product_name, product_category, avg_rating, review_count, total_units_sold,
    CAST(row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, review_count DESC NULLS LAST, product_key) AS BIGINT) AS highest_rating_rank,
    CAST(row_number() OVER (ORDER BY avg_rating ASC NULLS FIRST, review_count ASC NULLS FIRST, product_key) AS BIGINT) AS lowest_rating_rank,
    (SELECT rating_sales_correlation FROM quality_corr) AS rating_sales_correlation
  FROM quality_base
)
