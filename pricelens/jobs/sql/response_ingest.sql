-- One validation row per landed response: parsed, or rejected with a reason.
SELECT 'search_responses' AS table_name, CAST(product_id AS VARCHAR) || '|' || CAST(keyword AS VARCHAR) AS request_key, fetched_at, (CASE WHEN body IS NULL THEN 'null_body' WHEN regexp_full_match(body, '\s*') THEN 'empty' WHEN NOT json_valid(body) OR json_type(body::JSON) <> 'OBJECT' THEN 'not_json' WHEN json_extract(body, '$.data.ace_search_product_v4.data') IS NULL OR json_type(json_extract(body, '$.data.ace_search_product_v4.data')) = 'NULL' THEN 'no_data' END) IS NULL AS ok,
       CASE WHEN body IS NULL THEN 'null_body' WHEN regexp_full_match(body, '\s*') THEN 'empty' WHEN NOT json_valid(body) OR json_type(body::JSON) <> 'OBJECT' THEN 'not_json' WHEN json_extract(body, '$.data.ace_search_product_v4.data') IS NULL OR json_type(json_extract(body, '$.data.ace_search_product_v4.data')) = 'NULL' THEN 'no_data' END AS reason
FROM search_responses
UNION ALL
SELECT 'detail_responses' AS table_name, CAST(url AS VARCHAR) AS request_key, fetched_at, (CASE WHEN body IS NULL THEN 'null_body' WHEN regexp_full_match(body, '\s*') THEN 'empty' WHEN NOT json_valid(body) OR json_type(body::JSON) <> 'OBJECT' THEN 'not_json' WHEN json_extract(body, '$.data.pdpGetLayout') IS NULL OR json_type(json_extract(body, '$.data.pdpGetLayout')) = 'NULL' THEN 'no_data' END) IS NULL AS ok,
       CASE WHEN body IS NULL THEN 'null_body' WHEN regexp_full_match(body, '\s*') THEN 'empty' WHEN NOT json_valid(body) OR json_type(body::JSON) <> 'OBJECT' THEN 'not_json' WHEN json_extract(body, '$.data.pdpGetLayout') IS NULL OR json_type(json_extract(body, '$.data.pdpGetLayout')) = 'NULL' THEN 'no_data' END AS reason
FROM detail_responses
UNION ALL
SELECT 'facet_responses' AS table_name, CAST(category_id AS VARCHAR) AS request_key, fetched_at, (CASE WHEN body IS NULL THEN 'null_body' WHEN regexp_full_match(body, '\s*') THEN 'empty' WHEN NOT json_valid(body) OR json_type(body::JSON) <> 'OBJECT' THEN 'not_json' WHEN json_extract(body, '$.data.dynamicAttribute.data') IS NULL OR json_type(json_extract(body, '$.data.dynamicAttribute.data')) = 'NULL' THEN 'no_data' END) IS NULL AS ok,
       CASE WHEN body IS NULL THEN 'null_body' WHEN regexp_full_match(body, '\s*') THEN 'empty' WHEN NOT json_valid(body) OR json_type(body::JSON) <> 'OBJECT' THEN 'not_json' WHEN json_extract(body, '$.data.dynamicAttribute.data') IS NULL OR json_type(json_extract(body, '$.data.dynamicAttribute.data')) = 'NULL' THEN 'no_data' END AS reason
FROM facet_responses
UNION ALL
SELECT 'category_responses' AS table_name, CAST(category_id AS VARCHAR) || '|' || CAST(brand_value AS VARCHAR) AS request_key, fetched_at, (CASE WHEN body IS NULL THEN 'null_body' WHEN regexp_full_match(body, '\s*') THEN 'empty' WHEN NOT json_valid(body) OR json_type(body::JSON) <> 'OBJECT' THEN 'not_json' WHEN json_extract(body, '$.data.CategoryProducts') IS NULL OR json_type(json_extract(body, '$.data.CategoryProducts')) = 'NULL' THEN 'no_data' END) IS NULL AS ok,
       CASE WHEN body IS NULL THEN 'null_body' WHEN regexp_full_match(body, '\s*') THEN 'empty' WHEN NOT json_valid(body) OR json_type(body::JSON) <> 'OBJECT' THEN 'not_json' WHEN json_extract(body, '$.data.CategoryProducts') IS NULL OR json_type(json_extract(body, '$.data.CategoryProducts')) = 'NULL' THEN 'no_data' END AS reason
FROM category_responses
UNION ALL
SELECT 'showcase_responses' AS table_name, CAST(shop_id AS VARCHAR) AS request_key, fetched_at, (CASE WHEN body IS NULL THEN 'null_body' WHEN regexp_full_match(body, '\s*') THEN 'empty' WHEN NOT json_valid(body) OR json_type(body::JSON) <> 'OBJECT' THEN 'not_json' WHEN json_extract(body, '$.data.shopShowcasesByShopID') IS NULL OR json_type(json_extract(body, '$.data.shopShowcasesByShopID')) = 'NULL' THEN 'no_data' END) IS NULL AS ok,
       CASE WHEN body IS NULL THEN 'null_body' WHEN regexp_full_match(body, '\s*') THEN 'empty' WHEN NOT json_valid(body) OR json_type(body::JSON) <> 'OBJECT' THEN 'not_json' WHEN json_extract(body, '$.data.shopShowcasesByShopID') IS NULL OR json_type(json_extract(body, '$.data.shopShowcasesByShopID')) = 'NULL' THEN 'no_data' END AS reason
FROM showcase_responses
UNION ALL
SELECT 'shop_page_responses' AS table_name, CAST(shop_id AS VARCHAR) || '|' || CAST(showcase_id AS VARCHAR) || '|' || CAST(page AS VARCHAR) AS request_key, fetched_at, (CASE WHEN body IS NULL THEN 'null_body' WHEN regexp_full_match(body, '\s*') THEN 'empty' WHEN NOT json_valid(body) OR json_type(body::JSON) <> 'OBJECT' THEN 'not_json' WHEN json_extract(body, '$.data.GetShopProduct') IS NULL OR json_type(json_extract(body, '$.data.GetShopProduct')) = 'NULL' THEN 'no_data' END) IS NULL AS ok,
       CASE WHEN body IS NULL THEN 'null_body' WHEN regexp_full_match(body, '\s*') THEN 'empty' WHEN NOT json_valid(body) OR json_type(body::JSON) <> 'OBJECT' THEN 'not_json' WHEN json_extract(body, '$.data.GetShopProduct') IS NULL OR json_type(json_extract(body, '$.data.GetShopProduct')) = 'NULL' THEN 'no_data' END AS reason
FROM shop_page_responses
UNION ALL
SELECT 'category_tree' AS table_name, CAST(run_id AS VARCHAR) AS request_key, fetched_at, (CASE WHEN body IS NULL THEN 'null_body' WHEN regexp_full_match(body, '\s*') THEN 'empty' WHEN NOT json_valid(body) OR json_type(body::JSON) <> 'OBJECT' THEN 'not_json' WHEN json_extract(body, '$.data.CategoryAllList') IS NULL OR json_type(json_extract(body, '$.data.CategoryAllList')) = 'NULL' THEN 'no_data' END) IS NULL AS ok,
       CASE WHEN body IS NULL THEN 'null_body' WHEN regexp_full_match(body, '\s*') THEN 'empty' WHEN NOT json_valid(body) OR json_type(body::JSON) <> 'OBJECT' THEN 'not_json' WHEN json_extract(body, '$.data.CategoryAllList') IS NULL OR json_type(json_extract(body, '$.data.CategoryAllList')) = 'NULL' THEN 'no_data' END AS reason
FROM category_tree
