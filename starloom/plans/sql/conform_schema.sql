-- uses star_views
SELECT l.source_file, l.source_line,
  CASE WHEN coalesce((list_contains(h.header, 'id') OR list_contains(h.header, 'source_row_id')), false) THEN l.source_row_id END AS source_row_id,
  CASE WHEN coalesce(list_contains(h.header, 'customer_first_name'), false) THEN l.customer_first_name END AS customer_first_name,
  CASE WHEN coalesce(list_contains(h.header, 'customer_last_name'), false) THEN l.customer_last_name END AS customer_last_name,
  CASE WHEN coalesce(list_contains(h.header, 'customer_age'), false) THEN l.customer_age END AS customer_age,
  CASE WHEN coalesce(list_contains(h.header, 'customer_email'), false) THEN l.customer_email END AS customer_email,
  CASE WHEN coalesce(list_contains(h.header, 'customer_country'), false) THEN l.customer_country END AS customer_country,
  CASE WHEN coalesce(list_contains(h.header, 'customer_postal_code'), false) THEN l.customer_postal_code END AS customer_postal_code,
  CASE WHEN coalesce(list_contains(h.header, 'customer_pet_type'), false) THEN l.customer_pet_type END AS customer_pet_type,
  CASE WHEN coalesce(list_contains(h.header, 'customer_pet_name'), false) THEN l.customer_pet_name END AS customer_pet_name,
  CASE WHEN coalesce(list_contains(h.header, 'customer_pet_breed'), false) THEN l.customer_pet_breed END AS customer_pet_breed,
  CASE WHEN coalesce(list_contains(h.header, 'seller_first_name'), false) THEN l.seller_first_name END AS seller_first_name,
  CASE WHEN coalesce(list_contains(h.header, 'seller_last_name'), false) THEN l.seller_last_name END AS seller_last_name,
  CASE WHEN coalesce(list_contains(h.header, 'seller_email'), false) THEN l.seller_email END AS seller_email,
  CASE WHEN coalesce(list_contains(h.header, 'seller_country'), false) THEN l.seller_country END AS seller_country,
  CASE WHEN coalesce(list_contains(h.header, 'seller_postal_code'), false) THEN l.seller_postal_code END AS seller_postal_code,
  CASE WHEN coalesce(list_contains(h.header, 'product_name'), false) THEN l.product_name END AS product_name,
  CASE WHEN coalesce(list_contains(h.header, 'product_category'), false) THEN l.product_category END AS product_category,
  CASE WHEN coalesce(list_contains(h.header, 'product_price'), false) THEN l.product_price END AS product_price,
  CASE WHEN coalesce(list_contains(h.header, 'product_quantity'), false) THEN l.product_quantity END AS product_quantity,
  CASE WHEN coalesce(list_contains(h.header, 'sale_date'), false) THEN l.sale_date END AS sale_date,
  CASE WHEN coalesce(list_contains(h.header, 'sale_customer_id'), false) THEN l.sale_customer_id END AS sale_customer_id,
  CASE WHEN coalesce(list_contains(h.header, 'sale_seller_id'), false) THEN l.sale_seller_id END AS sale_seller_id,
  CASE WHEN coalesce(list_contains(h.header, 'sale_product_id'), false) THEN l.sale_product_id END AS sale_product_id,
  CASE WHEN coalesce(list_contains(h.header, 'sale_quantity'), false) THEN l.sale_quantity END AS sale_quantity,
  CASE WHEN coalesce(list_contains(h.header, 'sale_total_price'), false) THEN l.sale_total_price END AS sale_total_price,
  CASE WHEN coalesce(list_contains(h.header, 'store_name'), false) THEN l.store_name END AS store_name,
  CASE WHEN coalesce(list_contains(h.header, 'store_location'), false) THEN l.store_location END AS store_location,
  CASE WHEN coalesce(list_contains(h.header, 'store_city'), false) THEN l.store_city END AS store_city,
  CASE WHEN coalesce(list_contains(h.header, 'store_state'), false) THEN l.store_state END AS store_state,
  CASE WHEN coalesce(list_contains(h.header, 'store_country'), false) THEN l.store_country END AS store_country,
  CASE WHEN coalesce(list_contains(h.header, 'store_phone'), false) THEN l.store_phone END AS store_phone,
  CASE WHEN coalesce(list_contains(h.header, 'store_email'), false) THEN l.store_email END AS store_email,
  CASE WHEN coalesce(list_contains(h.header, 'pet_category'), false) THEN l.pet_category END AS pet_category,
  CASE WHEN coalesce(list_contains(h.header, 'product_weight'), false) THEN l.product_weight END AS product_weight,
  CASE WHEN coalesce(list_contains(h.header, 'product_color'), false) THEN l.product_color END AS product_color,
  CASE WHEN coalesce(list_contains(h.header, 'product_size'), false) THEN l.product_size END AS product_size,
  CASE WHEN coalesce(list_contains(h.header, 'product_brand'), false) THEN l.product_brand END AS product_brand,
  CASE WHEN coalesce(list_contains(h.header, 'product_material'), false) THEN l.product_material END AS product_material,
  CASE WHEN coalesce(list_contains(h.header, 'product_description'), false) THEN l.product_description END AS product_description,
  CASE WHEN coalesce(list_contains(h.header, 'product_rating'), false) THEN l.product_rating END AS product_rating,
  CASE WHEN coalesce(list_contains(h.header, 'product_reviews'), false) THEN l.product_reviews END AS product_reviews,
  CASE WHEN coalesce(list_contains(h.header, 'product_release_date'), false) THEN l.product_release_date END AS product_release_date,
  CASE WHEN coalesce(list_contains(h.header, 'product_expiry_date'), false) THEN l.product_expiry_date END AS product_expiry_date,
  CASE WHEN coalesce(list_contains(h.header, 'supplier_name'), false) THEN l.supplier_name END AS supplier_name,
  CASE WHEN coalesce(list_contains(h.header, 'supplier_contact'), false) THEN l.supplier_contact END AS supplier_contact,
  CASE WHEN coalesce(list_contains(h.header, 'supplier_email'), false) THEN l.supplier_email END AS supplier_email,
  CASE WHEN coalesce(list_contains(h.header, 'supplier_phone'), false) THEN l.supplier_phone END AS supplier_phone,
  CASE WHEN coalesce(list_contains(h.header, 'supplier_address'), false) THEN l.supplier_address END AS supplier_address,
  CASE WHEN coalesce(list_contains(h.header, 'supplier_city'), false) THEN l.supplier_city END AS supplier_city,
  CASE WHEN coalesce(list_contains(h.header, 'supplier_country'), false) THEN l.supplier_country END AS supplier_country
FROM lines l LEFT JOIN landing_files h ON h.file_path = l.source_file
