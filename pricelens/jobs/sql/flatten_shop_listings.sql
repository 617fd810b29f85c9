-- Every listing of every parsed shop page with price, campaign and stats as columns.
WITH ok AS (
  SELECT shop_id, json_extract(body, '$.data.GetShopProduct') AS d
  FROM shop_page_responses
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
),
items AS (
  SELECT shop_id, unnest(from_json(json_extract(d, '$.data'),
    '[{"product_id":"VARCHAR","name":"VARCHAR","product_url":"VARCHAR","price":{"text_idr":"VARCHAR"},
       "campaign":{"discounted_percentage":"VARCHAR","original_price_fmt":"VARCHAR","start_date":"VARCHAR","end_date":"VARCHAR"},
       "stats":{"reviewCount":"VARCHAR","rating":"VARCHAR"},"label_groups":[{"title":"VARCHAR"}]}]')) AS p
  FROM ok WHERE d IS NOT NULL AND json_type(d) <> 'NULL'
)
SELECT shop_id, p.product_id AS competitor_id, p.name AS product, p.product_url AS url,
       p.price.text_idr AS sale_price_text, p.campaign.discounted_percentage AS discount_text,
       p.campaign.original_price_fmt AS original_price_fmt, p.campaign.start_date AS start_date,
       p.campaign.end_date AS end_date, CASE WHEN regexp_full_match(p.stats.reviewCount, '-?[0-9]+') THEN TRY_CAST(p.stats.reviewCount AS INTEGER) END AS review_count,
       CASE WHEN regexp_full_match(p.stats.rating, '-?[0-9]+') THEN TRY_CAST(p.stats.rating AS INTEGER) END AS rating
FROM items
