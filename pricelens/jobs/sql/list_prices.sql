-- Normal price, sale price and discount of every shop listing.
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
SELECT p.product_id AS competitor_id,
       CASE WHEN coalesce(regexp_replace(replace(replace(p.campaign.original_price_fmt, 'Rp', ''), '.', ''), '^\s+|\s+$', '', 'g'), '') = '' THEN CASE WHEN regexp_full_match(regexp_replace(replace(replace(p.price.text_idr, 'Rp', ''), '.', ''), '^\s+|\s+$', '', 'g'), '[0-9]+') THEN TRY_CAST(regexp_replace(replace(replace(p.price.text_idr, 'Rp', ''), '.', ''), '^\s+|\s+$', '', 'g') AS BIGINT) END
            ELSE CASE WHEN regexp_full_match(regexp_replace(replace(replace(p.campaign.original_price_fmt, 'Rp', ''), '.', ''), '^\s+|\s+$', '', 'g'), '[0-9]+') THEN TRY_CAST(regexp_replace(replace(replace(p.campaign.original_price_fmt, 'Rp', ''), '.', ''), '^\s+|\s+$', '', 'g') AS BIGINT) END END AS normal_price,
       CASE WHEN regexp_full_match(regexp_replace(replace(replace(p.price.text_idr, 'Rp', ''), '.', ''), '^\s+|\s+$', '', 'g'), '[0-9]+') THEN TRY_CAST(regexp_replace(replace(replace(p.price.text_idr, 'Rp', ''), '.', ''), '^\s+|\s+$', '', 'g') AS BIGINT) END AS sale_price,
       CASE WHEN coalesce(regexp_replace(p.campaign.discounted_percentage, '^\s+|\s+$', '', 'g'), '') = '' THEN 0 ELSE CASE WHEN regexp_full_match(regexp_replace(p.campaign.discounted_percentage, '^\s+|\s+$', '', 'g'), '-?[0-9]+') THEN TRY_CAST(regexp_replace(p.campaign.discounted_percentage, '^\s+|\s+$', '', 'g') AS INTEGER) END END AS discount
FROM items
