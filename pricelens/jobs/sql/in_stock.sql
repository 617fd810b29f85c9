-- Detail offers with more than 50 in stock.
WITH ok AS (
  SELECT url, fetched_at, json_extract(body, '$.data.pdpGetLayout') AS d
  FROM detail_responses
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
),
parsed AS (
  SELECT url, fetched_at,
         from_json(json_extract(d, '$.components'),
           '[{"name":"VARCHAR","data":[{"name":"VARCHAR","price":{"value":"VARCHAR"},"stock":{"value":"VARCHAR"},
              "children":[{"productName":"VARCHAR","price":"VARCHAR","stock":{"stock":"VARCHAR"}}]}]}]') AS comps
  FROM ok WHERE d IS NOT NULL AND json_type(d) <> 'NULL'
),
classified AS (
  SELECT url, fetched_at,
         list_filter(comps, lambda c: c.name = 'new_variant_options') AS vars,
         list_filter(comps, lambda c: c.name = 'product_content') AS content
  FROM parsed
),
readable AS (
  SELECT *, list_filter(vars, lambda c: len(c.data) = 1 AND len(c.data[1].children) > 1) AS multi
  FROM classified WHERE len(list_filter(vars, lambda c: coalesce(len(c.data), 0) <> 1)) = 0
),
variant_rows AS (
  SELECT url, fetched_at, unnest(flatten(list_transform(multi, lambda c: c.data[1].children))) AS ch
  FROM readable WHERE len(multi) > 0
),
content_rows AS (
  SELECT url, fetched_at, unnest(flatten(list_transform(list_filter(content, lambda c: c.data IS NOT NULL),
                                                         lambda c: c.data))) AS x
  FROM readable WHERE len(multi) = 0
),
variants AS (
  SELECT url, fetched_at, ch.productName AS name,
         CASE WHEN regexp_full_match(ch.price, '-?[0-9]+') THEN TRY_CAST(ch.price AS BIGINT) END AS price,
         ch.stock.stock AS stock
  FROM variant_rows
),
products_ AS (
  SELECT url, fetched_at, x.name AS name,
         CASE WHEN regexp_full_match(x.price.value, '-?[0-9]+') THEN TRY_CAST(x.price.value AS BIGINT) END AS price,
         x.stock.value AS stock
  FROM content_rows
)
SELECT url, name, stock FROM (SELECT * FROM variants UNION ALL SELECT * FROM products_)
WHERE regexp_full_match(stock, '[0-9]+') AND CAST(stock AS DECIMAL(38, 0)) > 50
