-- Requests to make: one per latest leaf and brand of the category's latest usable facet fetch.
WITH flat AS (
  WITH ok AS (
    SELECT fetched_at, json_extract(body, '$.data.CategoryAllList') AS d
    FROM category_tree
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
  ),
  c1 AS (
    SELECT fetched_at, unnest(from_json(json_extract(d, '$.categories'),
      '[{"id":"VARCHAR","identifier":"VARCHAR","name":"VARCHAR","child":[{"id":"VARCHAR","name":"VARCHAR","url":"VARCHAR",
         "child":[{"id":"VARCHAR","name":"VARCHAR","url":"VARCHAR"}]}]}]')) AS a
    FROM ok WHERE d IS NOT NULL AND json_type(d) <> 'NULL'
  ),
  c2 AS (SELECT fetched_at, a.identifier AS main_category, unnest(a.child) AS b FROM c1),
  c3 AS (SELECT fetched_at, main_category, b.name AS sub_category, unnest(b.child) AS c FROM c2)
  SELECT fetched_at,
         CASE WHEN regexp_full_match(c.id, '-?[0-9]+') THEN TRY_CAST(c.id AS BIGINT) END AS category_id,
         c.name AS name, c.url AS url, main_category, sub_category
  FROM c3
),
leaves AS (
  SELECT DISTINCT category_id, name AS child_category, url, main_category, sub_category
  FROM flat WHERE fetched_at = (SELECT max(fetched_at) FROM flat)
),
bf AS (
  WITH ok AS (
    SELECT category_id, fetched_at, json_extract(body, '$.data.dynamicAttribute.data') AS d
    FROM facet_responses
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
  ),
  f AS (
    SELECT category_id, fetched_at,
           list_filter(from_json(json_extract(d, '$.filter'),
             '[{"title":"VARCHAR","options":[{"name":"VARCHAR","key":"VARCHAR","value":"VARCHAR"}]}]'),
             lambda x: x.title = 'Merek') AS m
    FROM ok WHERE d IS NOT NULL AND json_type(d) <> 'NULL'
  ),
  o AS (SELECT category_id, fetched_at, unnest(m[1].options) AS o FROM f WHERE len(m) = 1)
  SELECT category_id, fetched_at, o.name AS brand_name, o.key AS brand_key, o.value AS brand_value FROM o
),
current AS (
  SELECT DISTINCT category_id, brand_name, brand_value FROM bf b
  WHERE fetched_at = (SELECT max(fetched_at) FROM bf c WHERE c.category_id = b.category_id)
)
SELECT category_id, replace(CASE WHEN strpos(url, '.example/p/') > 0
                                 THEN substr(url, length(url) - strpos(reverse(url), reverse('.example/p/')) + 2)
                                 ELSE url END, '/', '_') AS identifier,
       main_category, sub_category, child_category, brand_name, brand_value
FROM leaves JOIN current USING (category_id)
