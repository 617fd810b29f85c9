-- Listings of each chosen showcase's pages up to the first page whose next link is empty.
WITH chosen AS (
WITH ok AS (
    SELECT row_number() OVER () AS rid, shop_id, run_id, json_extract(body, '$.data.shopShowcasesByShopID') AS d
    FROM showcase_responses
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
  ),
  parsed AS (SELECT * FROM ok WHERE d IS NOT NULL AND json_type(d) <> 'NULL'),
  entries AS (
    SELECT rid, shop_id, run_id,
           unnest(from_json(json_extract(d, '$.result'), '[{"id":"VARCHAR","title":"VARCHAR","type":"VARCHAR"}]')) AS s
    FROM parsed
  ),
  own AS (
    SELECT rid, shop_id, run_id, s.id AS showcase_id, s.title AS title FROM entries
    WHERE regexp_full_match(s.type, '-?[0-9]+') AND TRY_CAST(s.type AS INTEGER) = 1
  )
  SELECT DISTINCT shop_id, run_id, showcase_id, title FROM (
    SELECT shop_id, run_id, showcase_id, title FROM own
    UNION ALL
    SELECT shop_id, run_id, 'etalase', NULL FROM parsed WHERE rid NOT IN (SELECT rid FROM own)
  )
),
pages_ok AS (
  SELECT shop_id, showcase_id, page, run_id, json_extract(body, '$.data.GetShopProduct') AS d
  FROM shop_page_responses
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
),
pages AS (SELECT * FROM pages_ok WHERE d IS NOT NULL AND json_type(d) <> 'NULL'),
last AS (
  SELECT shop_id, run_id, showcase_id,
         min(CASE WHEN json_extract_string(d, '$.links.next') = '' THEN page END) AS last_page
  FROM pages GROUP BY shop_id, run_id, showcase_id
),
kept AS (
  SELECT g.*, c.title
  FROM pages g
  JOIN chosen c USING (shop_id, run_id, showcase_id)
  LEFT JOIN last l USING (shop_id, run_id, showcase_id)
  WHERE l.last_page IS NULL OR g.page <= l.last_page
),
items AS (
  SELECT shop_id, run_id, showcase_id, page, title, unnest(from_json(json_extract(d, '$.data'),
    '[{"product_id":"VARCHAR","name":"VARCHAR","product_url":"VARCHAR","price":{"text_idr":"VARCHAR"},
       "campaign":{"discounted_percentage":"VARCHAR","original_price_fmt":"VARCHAR","start_date":"VARCHAR","end_date":"VARCHAR"},
       "stats":{"reviewCount":"VARCHAR","rating":"VARCHAR"},"label_groups":[{"title":"VARCHAR"}]}]')) AS p
  FROM kept
)
SELECT shop_id, run_id, showcase_id, page, title AS category, p.product_id AS product_id, p.name AS name,
       p.product_url AS product_url, p.price.text_idr AS price_text,
       p.campaign.discounted_percentage AS discounted_percentage, p.campaign.original_price_fmt AS original_price_fmt,
       p.campaign.start_date AS start_date, p.campaign.end_date AS end_date,
       CASE WHEN regexp_full_match(p.stats.reviewCount, '-?[0-9]+') THEN TRY_CAST(p.stats.reviewCount AS INTEGER) END AS review_count, CASE WHEN regexp_full_match(p.stats.rating, '-?[0-9]+') THEN TRY_CAST(p.stats.rating AS INTEGER) END AS rating,
       list_transform(p.label_groups, lambda g: g.title) AS labels
FROM items
