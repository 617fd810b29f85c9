-- Similarity of each search listing's cleaned keyword and cleaned name.
WITH listings AS (
  WITH ok AS (
    SELECT product_id, keyword, fetched_at,
           json_extract(body, '$.data.ace_search_product_v4.data') AS d
    FROM search_responses
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
  ),
  parsed AS (
    SELECT *, coalesce(json_array_length(json_extract(d, '$.products')), 0) AS n_hits
    FROM ok WHERE d IS NOT NULL AND json_type(d) <> 'NULL'
  ),
  direct AS (
    SELECT product_id, keyword, fetched_at, unnest(from_json(json_extract(d, '$.products'),
      '[{"id":"VARCHAR","name":"VARCHAR","price":"VARCHAR","originalPrice":"VARCHAR","discountPercentage":"VARCHAR",
         "countReview":"VARCHAR","url":"VARCHAR","shop":{"name":"VARCHAR","city":"VARCHAR","isOfficial":"BOOLEAN"}}]')) AS p
    FROM parsed WHERE n_hits > 0
  ),
  rel AS (
    SELECT product_id, keyword, fetched_at, unnest(from_json(json_extract(d, '$.related.otherRelated'),
      '[{"keyword":"VARCHAR","product":[{"id":"VARCHAR","name":"VARCHAR","price":"VARCHAR","countReview":"VARCHAR",
         "url":"VARCHAR","shop":{"name":"VARCHAR","city":"VARCHAR","isOfficial":"BOOLEAN"}}]}]')) AS r
    FROM parsed WHERE n_hits = 0
  ),
  fallback AS (SELECT product_id, keyword, fetched_at, r.keyword AS rk, unnest(r.product) AS p FROM rel)
  SELECT product_id, keyword, 'found' AS search_type, p.id AS listing_id, p.name AS name, p.price AS price,
         p.originalPrice AS original_price,
         CASE WHEN regexp_full_match(p.discountPercentage, '-?[0-9]+') THEN TRY_CAST(p.discountPercentage AS INTEGER) END AS discount_pct,
         CASE WHEN regexp_full_match(p.countReview, '-?[0-9]+') THEN TRY_CAST(p.countReview AS INTEGER) END AS review_count,
         p.url AS url, p.shop.city AS city, p.shop.name AS shop_name, p.shop.isOfficial AS is_official,
         fetched_at, CAST(fetched_at AS DATE) AS snapshot_day
  FROM direct
  UNION ALL
  SELECT product_id, keyword, 'not found using new keyword: ' || rk, p.id, p.name, p.price, NULL, NULL,
         CASE WHEN regexp_full_match(p.countReview, '-?[0-9]+') THEN TRY_CAST(p.countReview AS INTEGER) END,
         p.url, p.shop.city, p.shop.name, p.shop.isOfficial, fetched_at, CAST(fetched_at AS DATE)
  FROM fallback
),
c AS (SELECT regexp_replace(regexp_replace(lower(keyword), '[^a-z ]', '', 'g'), ' {2,}', ' ', 'g') AS left_name, regexp_replace(regexp_replace(lower(name), '[^a-z ]', '', 'g'), ' {2,}', ' ', 'g') AS right_name FROM listings),
n AS (SELECT *, regexp_replace(CASE WHEN regexp_extract(regexp_replace(lower(left_name), '\b(g|kg|ml|l|gr|goods|daun|murah|promo|diskon|termurah|kedaiku|1ntergalaksi)\b', '', 'gi'), '\b(segari|sayurbox|happyfresh|alfamart|indomaret)\b', 1) <> '' THEN regexp_replace(regexp_replace(lower(left_name), '\b(g|kg|ml|l|gr|goods|daun|murah|promo|diskon|termurah|kedaiku|1ntergalaksi)\b', '', 'gi'), '\b' || regexp_extract(regexp_replace(lower(left_name), '\b(g|kg|ml|l|gr|goods|daun|murah|promo|diskon|termurah|kedaiku|1ntergalaksi)\b', '', 'gi'), '\b(segari|sayurbox|happyfresh|alfamart|indomaret)\b', 1) || '\b', upper(substr(regexp_extract(regexp_replace(lower(left_name), '\b(g|kg|ml|l|gr|goods|daun|murah|promo|diskon|termurah|kedaiku|1ntergalaksi)\b', '', 'gi'), '\b(segari|sayurbox|happyfresh|alfamart|indomaret)\b', 1), 1, 2))) ELSE regexp_replace(lower(left_name), '\b(g|kg|ml|l|gr|goods|daun|murah|promo|diskon|termurah|kedaiku|1ntergalaksi)\b', '', 'gi') END, '[-_ .,''"/()]', '', 'g') AS na, regexp_replace(CASE WHEN regexp_extract(regexp_replace(lower(right_name), '\b(g|kg|ml|l|gr|goods|daun|murah|promo|diskon|termurah|kedaiku|1ntergalaksi)\b', '', 'gi'), '\b(segari|sayurbox|happyfresh|alfamart|indomaret)\b', 1) <> '' THEN regexp_replace(regexp_replace(lower(right_name), '\b(g|kg|ml|l|gr|goods|daun|murah|promo|diskon|termurah|kedaiku|1ntergalaksi)\b', '', 'gi'), '\b' || regexp_extract(regexp_replace(lower(right_name), '\b(g|kg|ml|l|gr|goods|daun|murah|promo|diskon|termurah|kedaiku|1ntergalaksi)\b', '', 'gi'), '\b(segari|sayurbox|happyfresh|alfamart|indomaret)\b', 1) || '\b', upper(substr(regexp_extract(regexp_replace(lower(right_name), '\b(g|kg|ml|l|gr|goods|daun|murah|promo|diskon|termurah|kedaiku|1ntergalaksi)\b', '', 'gi'), '\b(segari|sayurbox|happyfresh|alfamart|indomaret)\b', 1), 1, 2))) ELSE regexp_replace(lower(right_name), '\b(g|kg|ml|l|gr|goods|daun|murah|promo|diskon|termurah|kedaiku|1ntergalaksi)\b', '', 'gi') END, '[-_ .,''"/()]', '', 'g') AS nb FROM c),
g AS (
  SELECT *,
    CASE WHEN length(na) >= 3 THEN [substr(na, i, 3) FOR i IN range(1, length(na) - 1)] ELSE [] END AS ga,
    CASE WHEN length(nb) >= 3 THEN [substr(nb, i, 3) FOR i IN range(1, length(nb) - 1)] ELSE [] END AS gb
  FROM n
)
SELECT left_name, right_name,
       CASE WHEN left_name IS NOT NULL AND right_name IS NOT NULL THEN
         CAST(floor(100.0 * (len(list_filter(ga, lambda x: list_contains(gb, x)))
                             + len(list_filter(gb, lambda x: list_contains(ga, x))))
                    / (0.01 + greatest(len(ga), len(gb))) / 2.0) AS INTEGER) END AS similarity
FROM g
