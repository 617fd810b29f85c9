-- Own products allowed for price checking.
SELECT product_id, product_name, brand_name, l1_category_name
FROM products
WHERE source_status = 'SOURCE'
  AND product_name IS NOT NULL
  AND l1_category_name IS NOT NULL
  AND l1_category_name NOT IN ('Special Deals [OFF]', 'Official Merchandise', '[OFF} Kesehatan',
                               'House Kitchen ( Raw Material )', 'Internal Warehouse', 'Diskon s.d 40%',
                               'Tiket', 'Voucher Langganan')
  AND strpos(lower(product_name), 'kedaiku') = 0
  AND strpos(lower(product_name), '1ntergalaksi') = 0
  AND strpos(lower(product_name), 'test') = 0
