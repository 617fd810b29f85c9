-- Price snapshot rows of every run of the listed shops, with the shop's id.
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
  SELECT shop_id, run_id, title, unnest(from_json(json_extract(d, '$.data'),
    '[{"product_id":"VARCHAR","name":"VARCHAR","product_url":"VARCHAR","price":{"text_idr":"VARCHAR"},
       "campaign":{"discounted_percentage":"VARCHAR","original_price_fmt":"VARCHAR","start_date":"VARCHAR","end_date":"VARCHAR"},
       "stats":{"reviewCount":"VARCHAR","rating":"VARCHAR"},"label_groups":[{"title":"VARCHAR"}]}]')) AS p
  FROM kept
),
starts AS (
  SELECT shop_id, run_id, min(fetched_at) AS date FROM (
    SELECT shop_id, run_id, fetched_at FROM showcase_responses
    UNION ALL SELECT shop_id, run_id, fetched_at FROM shop_page_responses) GROUP BY shop_id, run_id
),
rows AS (
  SELECT sh.shop_id, p.product_id AS competitor_id, p.product_id AS competitor_skuid, p.name AS product, i.title AS category,
         '' AS unit,
         CASE WHEN coalesce(regexp_replace(replace(replace(p.campaign.original_price_fmt, 'Rp', ''), '.', ''), '^\s+|\s+$', '', 'g'), '') = '' THEN CASE WHEN regexp_full_match(regexp_replace(replace(replace(p.price.text_idr, 'Rp', ''), '.', ''), '^\s+|\s+$', '', 'g'), '[0-9]+') THEN TRY_CAST(regexp_replace(replace(replace(p.price.text_idr, 'Rp', ''), '.', ''), '^\s+|\s+$', '', 'g') AS BIGINT) END
              ELSE CASE WHEN regexp_full_match(regexp_replace(replace(replace(p.campaign.original_price_fmt, 'Rp', ''), '.', ''), '^\s+|\s+$', '', 'g'), '[0-9]+') THEN TRY_CAST(regexp_replace(replace(replace(p.campaign.original_price_fmt, 'Rp', ''), '.', ''), '^\s+|\s+$', '', 'g') AS BIGINT) END END AS normal_price,
         CASE WHEN regexp_full_match(regexp_replace(replace(replace(p.price.text_idr, 'Rp', ''), '.', ''), '^\s+|\s+$', '', 'g'), '[0-9]+') THEN TRY_CAST(regexp_replace(replace(replace(p.price.text_idr, 'Rp', ''), '.', ''), '^\s+|\s+$', '', 'g') AS BIGINT) END AS sale_price,
         '' AS unit_price,
         coalesce(p.campaign.start_date, '') || ' _ ' || coalesce(p.campaign.end_date, '') AS promo,
         CASE WHEN coalesce(regexp_replace(p.campaign.discounted_percentage, '^\s+|\s+$', '', 'g'), '') = '' THEN 0 ELSE CASE WHEN regexp_full_match(regexp_replace(p.campaign.discounted_percentage, '^\s+|\s+$', '', 'g'), '-?[0-9]+') THEN TRY_CAST(regexp_replace(p.campaign.discounted_percentage, '^\s+|\s+$', '', 'g') AS INTEGER) END END AS discount,
         '' AS quantity, '' AS sameday_quantity,
         TRY_CAST(nullif(regexp_extract(list_filter(list_transform(p.label_groups, lambda g: g.title), lambda t: regexp_matches(t, '[0-9]+\+? terjual'))[1], '([0-9]+)\+? terjual', 1), '') AS BIGINT) AS sold,
         '' AS stock_type, '' AS out_of_stock, 'marketplace' AS web, sh.source,
         CASE WHEN regexp_full_match(p.stats.reviewCount, '-?[0-9]+') THEN TRY_CAST(p.stats.reviewCount AS INTEGER) END AS review_count,
         CASE WHEN regexp_full_match(p.stats.rating, '-?[0-9]+') THEN TRY_CAST(p.stats.rating AS INTEGER) END AS rating,
         s.date, '' AS own_id, p.product_url AS url, CAST(s.date AS DATE) AS date_key
  FROM items i
  JOIN starts s USING (shop_id, run_id)
  JOIN shops sh USING (shop_id)
)
SELECT DISTINCT * FROM rows WHERE sale_price IS NOT NULL
