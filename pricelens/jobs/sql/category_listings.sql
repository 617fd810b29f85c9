-- Listings of each latest leaf category and brand, tagged with three category levels.
-- A response takes its brand from the latest usable facet fetch of its category at
-- or before the response.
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
brands AS (SELECT DISTINCT category_id, fetched_at, brand_name, brand_value FROM bf),
fetches AS (SELECT DISTINCT category_id, fetched_at FROM bf),
ok AS (
  SELECT category_id, brand_value, fetched_at, json_extract(body, '$.data.CategoryProducts') AS d
  FROM category_responses
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
),
responses AS (
  SELECT r.*, (SELECT max(f.fetched_at) FROM fetches f
               WHERE f.category_id = r.category_id AND f.fetched_at <= r.fetched_at) AS facet_at
  FROM ok r WHERE d IS NOT NULL AND json_type(d) <> 'NULL'
),
tagged AS (
  SELECT r.category_id, r.fetched_at, r.d, b.brand_name AS brand
  FROM responses r JOIN brands b
    ON b.category_id = r.category_id AND b.fetched_at = r.facet_at AND b.brand_value = r.brand_value
),
items AS (
  SELECT t.fetched_at, t.brand, l.main_category, l.sub_category, l.child_category,
         unnest(from_json(json_extract(t.d, '$.data'),
           '[{"id":"VARCHAR","name":"VARCHAR","url":"VARCHAR","price":"VARCHAR","priceInt":"VARCHAR",
              "original_price":"VARCHAR","countReview":"VARCHAR","discountPercentage":"VARCHAR","rating":"VARCHAR",
              "shop":{"name":"VARCHAR","location":"VARCHAR"}}]')) AS p
  FROM tagged t JOIN leaves l USING (category_id)
),
rows AS (
  SELECT p.id AS listing_id, p.name AS name, p.url AS url, p.price AS price,
         CASE WHEN regexp_full_match(p.priceInt, '-?[0-9]+') THEN TRY_CAST(p.priceInt AS BIGINT) END AS price_int, p.original_price AS original_price,
         CASE WHEN regexp_full_match(p.countReview, '-?[0-9]+') THEN TRY_CAST(p.countReview AS INTEGER) END AS review_count,
         CASE WHEN regexp_full_match(p.discountPercentage, '-?[0-9]+') THEN TRY_CAST(p.discountPercentage AS INTEGER) END AS discount_pct,
         p.rating AS rating, p.shop.name AS shop_name, p.shop.location AS shop_location,
         main_category, sub_category, child_category, brand, fetched_at
  FROM items
)
SELECT * FROM rows WHERE price_int IS NOT NULL AND review_count IS NOT NULL AND discount_pct IS NOT NULL
