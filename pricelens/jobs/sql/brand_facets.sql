-- Brand options of facet responses with exactly one filter titled Merek.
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
