-- Latest-day listings priced below the run day's cost rounded to whole rupiah.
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
latest AS (SELECT * FROM listings WHERE snapshot_day = (SELECT max(snapshot_day) FROM listings)),
p AS (SELECT *, regexp_replace(replace(replace(price, 'Rp', ''), '.', ''), '^\s+|\s+$', '', 'g') AS pt FROM latest),
c AS (SELECT DISTINCT product_id, cogs FROM costs
      WHERE date_key = (SELECT max(CAST(fetched_at AS DATE)) FROM search_responses))
SELECT product_id, listing_id, CAST(pt AS BIGINT) AS price, cogs
FROM p JOIN c USING (product_id)
WHERE regexp_full_match(pt, '[0-9]+') AND round(cogs, 0) > CAST(pt AS BIGINT)
