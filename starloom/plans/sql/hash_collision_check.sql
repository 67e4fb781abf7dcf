-- uses star_views
SELECT 'customer' AS entity, customer_bk AS bk, CAST(count(*) AS BIGINT) AS tuples
FROM (SELECT DISTINCT customer_bk, customer_first_name, customer_last_name, customer_age, customer_email, customer_country, customer_postal_code, customer_pet_type, customer_pet_name, customer_pet_breed FROM keyed) GROUP BY customer_bk HAVING count(*) > 1
UNION ALL
SELECT 'seller' AS entity, seller_bk AS bk, CAST(count(*) AS BIGINT) AS tuples
FROM (SELECT DISTINCT seller_bk, seller_first_name, seller_last_name, seller_email, seller_country, seller_postal_code FROM keyed) GROUP BY seller_bk HAVING count(*) > 1
UNION ALL
SELECT 'product' AS entity, product_bk AS bk, CAST(count(*) AS BIGINT) AS tuples
FROM (SELECT DISTINCT product_bk, product_name, product_category, product_price, product_quantity, pet_category, product_weight, product_color, product_size, product_brand, product_material, product_description, product_rating, product_reviews, product_release_date, product_expiry_date FROM keyed) GROUP BY product_bk HAVING count(*) > 1
UNION ALL
SELECT 'store' AS entity, store_bk AS bk, CAST(count(*) AS BIGINT) AS tuples
FROM (SELECT DISTINCT store_bk, store_name, store_location, store_city, store_state, store_country, store_phone, store_email FROM keyed) GROUP BY store_bk HAVING count(*) > 1
UNION ALL
SELECT 'supplier' AS entity, supplier_bk AS bk, CAST(count(*) AS BIGINT) AS tuples
FROM (SELECT DISTINCT supplier_bk, supplier_name, supplier_contact, supplier_email, supplier_phone, supplier_address, supplier_city, supplier_country FROM keyed) GROUP BY supplier_bk HAVING count(*) > 1
