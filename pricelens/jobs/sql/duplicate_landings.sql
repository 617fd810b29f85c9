-- Landed response rows equal in every column that occur more than once, per table.
SELECT 'search_responses' AS table_name, CAST(product_id AS VARCHAR) || '|' || CAST(keyword AS VARCHAR) AS request_key, fetched_at, count(*) AS copies
FROM search_responses GROUP BY product_id, keyword, run_id, fetched_at, landed_at, body HAVING count(*) > 1
UNION ALL
SELECT 'detail_responses' AS table_name, CAST(url AS VARCHAR) AS request_key, fetched_at, count(*) AS copies
FROM detail_responses GROUP BY url, run_id, fetched_at, landed_at, body HAVING count(*) > 1
UNION ALL
SELECT 'facet_responses' AS table_name, CAST(category_id AS VARCHAR) AS request_key, fetched_at, count(*) AS copies
FROM facet_responses GROUP BY category_id, run_id, fetched_at, landed_at, body HAVING count(*) > 1
UNION ALL
SELECT 'category_responses' AS table_name, CAST(category_id AS VARCHAR) || '|' || CAST(brand_value AS VARCHAR) AS request_key, fetched_at, count(*) AS copies
FROM category_responses GROUP BY category_id, brand_value, run_id, fetched_at, landed_at, body HAVING count(*) > 1
UNION ALL
SELECT 'showcase_responses' AS table_name, CAST(shop_id AS VARCHAR) AS request_key, fetched_at, count(*) AS copies
FROM showcase_responses GROUP BY shop_id, run_id, fetched_at, landed_at, body HAVING count(*) > 1
UNION ALL
SELECT 'shop_page_responses' AS table_name, CAST(shop_id AS VARCHAR) || '|' || CAST(showcase_id AS VARCHAR) || '|' || CAST(page AS VARCHAR) AS request_key, fetched_at, count(*) AS copies
FROM shop_page_responses GROUP BY shop_id, showcase_id, page, run_id, fetched_at, landed_at, body HAVING count(*) > 1
UNION ALL
SELECT 'category_tree' AS table_name, CAST(run_id AS VARCHAR) AS request_key, fetched_at, count(*) AS copies
FROM category_tree GROUP BY run_id, fetched_at, landed_at, body HAVING count(*) > 1
