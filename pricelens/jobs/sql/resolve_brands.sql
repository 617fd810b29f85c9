-- Brand confirming a match for each searched product and keyword.
WITH l AS (SELECT DISTINCT product_id, keyword FROM search_responses)
SELECT l.product_id, l.keyword, CASE WHEN strpos(lower(l.keyword), lower(p.brand_name)) > 0 THEN lower(p.brand_name)
            WHEN length(string_split(l.keyword, ' ')[1]) >= 3 THEN string_split(l.keyword, ' ')[1]
            ELSE string_split(l.keyword, ' ')[2] END AS brand_name FROM l LEFT JOIN products p USING (product_id)
