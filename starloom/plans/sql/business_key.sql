-- uses star_views
SELECT raw_sale_key, customer_bk, seller_bk, product_bk, store_bk, supplier_bk FROM keyed
