-- Median ratio of each official shop's sale prices to the own catalog's costs by day,
-- over all pairs of a listing name and an own product that match by size, brand and similarity.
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
priced AS (
  SELECT i.shop_id, sh.source, CAST(s.date AS DATE) AS date_key, p.product_id AS competitor_id, p.name AS name,
         regexp_replace(replace(replace(p.price.text_idr, 'Rp', ''), '.', ''), '^\s+|\s+$', '', 'g') AS price_text
  FROM items i JOIN starts s USING (shop_id, run_id) JOIN shops sh USING (shop_id)
),
listings AS (
  SELECT shop_id, source, date_key, competitor_id, name, min(TRY_CAST(price_text AS BIGINT)) AS sale_price
  FROM priced WHERE regexp_full_match(price_text, '[0-9]+') GROUP BY ALL
),
keywords AS (
  SELECT product_id, lower(brand_name) AS catalog_brand, trim(regexp_replace(lower(product_name), '[^a-z0-9 ]', '', 'g')) AS keyword
  FROM products WHERE product_name IS NOT NULL
),
own AS (
  SELECT product_id, keyword,
         CASE WHEN strpos(keyword, catalog_brand) > 0 THEN catalog_brand
              WHEN length(string_split(keyword, ' ')[1]) >= 3 THEN string_split(keyword, ' ')[1]
              ELSE string_split(keyword, ' ')[2] END AS brand
  FROM keywords
),
cleaned AS (
  SELECT text, regexp_replace(regexp_replace(lower(text), '[^a-z ]', '', 'g'), ' {2,}', ' ', 'g') AS c,
         nullif(regexp_extract(lower(text), '\b([0-9]+(?:[.,][0-9]+)?)\s?(?:gram|g|ml|litre|liter|l|kilogram|kg|gr|mg|lembar)\b', 1), '') AS size
  FROM (SELECT name AS text FROM listings UNION SELECT keyword FROM own) WHERE text IS NOT NULL
),
stopped AS (
  SELECT *, regexp_replace(c, '\b(g|kg|ml|l|gr|goods|daun|murah|promo|diskon|termurah|kedaiku|1ntergalaksi)\b', '', 'g') AS s FROM cleaned
),
worded AS (SELECT *, regexp_extract(s, '\b(segari|sayurbox|happyfresh|alfamart|indomaret)\b', 1) AS w FROM stopped),
normed AS (
  SELECT text, size, regexp_replace(CASE WHEN w <> '' THEN regexp_replace(s, '\b' || w || '\b', upper(substr(w, 1, 2))) ELSE s END,
                                    '[-_ .,''"/()]', '', 'g') AS n
  FROM worded
),
grams AS (
  SELECT text, size, CASE WHEN length(n) >= 3 THEN [substr(n, i, 3) FOR i IN range(1, length(n) - 1)] ELSE [] END AS g FROM normed
),
pairs AS (
  SELECT o.product_id, a.text AS name, a.g AS ga, b.g AS gb
  FROM own o JOIN grams b ON b.text = o.keyword JOIN grams a ON a.size = b.size
  WHERE (o.brand = '' OR strpos(lower(a.text), o.brand) > 0) AND a.text IN (SELECT name FROM listings)
),
matches AS (
  SELECT product_id, name,
         regexp_replace(nullif(regexp_extract(lower(name), '\bisi\b\s*(\S+)', 1), ''), '[^a-zA-Z0-9]', ' ', 'g') AS tok
  FROM pairs
  WHERE floor(100.0 * (len(list_filter(ga, lambda x: list_contains(gb, x))) + len(list_filter(gb, lambda x: list_contains(ga, x))))
              / (0.01 + greatest(len(ga), len(gb))) / 2.0) > 30
),
packed AS (
  SELECT product_id, name, coalesce(TRY_CAST(coalesce(nullif(regexp_extract(tok, '([0-9]+)x\s*[0-9]', 1), ''), nullif(regexp_extract(tok, '([0-9]+)pc', 1), ''),
         CASE WHEN regexp_full_match(tok, '[0-9]+') THEN tok END, '1') AS INTEGER), 1) AS pack_count
  FROM matches
),
ratios AS (
  SELECT l.*, k.product_id, CAST(l.sale_price AS DOUBLE) / k.pack_count / CAST(c.cogs AS DOUBLE) AS ratio
  FROM listings l JOIN packed k USING (name)
  JOIN (SELECT DISTINCT product_id, date_key, cogs FROM costs WHERE cogs > 0) c USING (product_id, date_key)
  WHERE k.pack_count <> 0
)
SELECT shop_id, date_key, source, count(DISTINCT competitor_id) AS listings, count(DISTINCT product_id) AS products,
       median(ratio) AS price_index
FROM ratios GROUP BY shop_id, date_key, source
