-- Showcases to page through per shop run: type-1 showcases, else the whole shop.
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
