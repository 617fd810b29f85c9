-- Promotion period text of every shop listing.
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
SELECT p.product_id AS competitor_id, coalesce(p.campaign.start_date, '') || ' _ ' || coalesce(p.campaign.end_date, '') AS promo
FROM items
