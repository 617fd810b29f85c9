-- Best daily position and appearances of each listing in each product's direct results.
WITH hits AS (
  WITH ok AS (
    SELECT product_id, keyword, fetched_at, json_extract(body, '$.data.ace_search_product_v4.data') AS d
    FROM search_responses
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
  ),
  parsed AS (SELECT * FROM ok WHERE d IS NOT NULL AND json_type(d) <> 'NULL'),
  hits AS (
    SELECT product_id, keyword, fetched_at,
           from_json(json_extract(d, '$.products'),
             '[{"id":"VARCHAR","name":"VARCHAR","price":"VARCHAR","url":"VARCHAR","shop":{"city":"VARCHAR"}}]') AS ps
    FROM parsed WHERE coalesce(json_array_length(json_extract(d, '$.products')), 0) > 0
  ),
  e AS (SELECT product_id, keyword, fetched_at, unnest(range(len(ps))) AS i, ps FROM hits)
  SELECT product_id, keyword, CAST(i AS INTEGER) AS position, ps[i + 1].id AS listing_id, ps[i + 1].name AS name,
         ps[i + 1].price AS price, ps[i + 1].url AS url, ps[i + 1].shop.city AS city, fetched_at, 'found' AS search_type
  FROM e WHERE i = 0 OR NOT coalesce(list_contains([x.id for x in ps[1:i]], ps[i + 1].id), false)
),
d AS (
  SELECT product_id, listing_id, CAST(fetched_at AS DATE) AS snapshot_day, min(position) AS best_position,
         count(*) AS appearances
  FROM hits GROUP BY ALL
)
SELECT *, min(snapshot_day) OVER (PARTITION BY product_id, listing_id) AS first_seen FROM d
