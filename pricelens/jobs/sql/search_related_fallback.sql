-- Rows from related keywords of searches without direct hits.
WITH ok AS (
  SELECT product_id, keyword, fetched_at, json_extract(body, '$.data.ace_search_product_v4.data') AS d
  FROM search_responses
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
),
parsed AS (SELECT * FROM ok WHERE d IS NOT NULL AND json_type(d) <> 'NULL'
           AND coalesce(json_array_length(json_extract(d, '$.products')), 0) = 0),
rel AS (
  SELECT product_id, keyword, fetched_at, unnest(from_json(json_extract(d, '$.related.otherRelated'),
    '[{"keyword":"VARCHAR","product":[{"id":"VARCHAR","name":"VARCHAR","price":"VARCHAR","countReview":"VARCHAR",
       "url":"VARCHAR","shop":{"city":"VARCHAR"}}]}]')) AS r
  FROM parsed
),
f AS (SELECT product_id, keyword, fetched_at, r.keyword AS rk, unnest(r.product) AS p FROM rel)
SELECT product_id, keyword, rk AS related_keyword, p.id AS listing_id, p.name AS name, p.price AS price, p.url AS url,
       p.shop.city AS city,
       CASE WHEN regexp_full_match(p.countReview, '-?[0-9]+') THEN TRY_CAST(p.countReview AS INTEGER) END AS review_count,
       fetched_at, 'not found using new keyword: ' || rk AS search_type
FROM f
