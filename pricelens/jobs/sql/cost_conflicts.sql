-- Own products with missing, null-only, zero or conflicting costs on the run day.
WITH run AS (SELECT max(CAST(fetched_at AS DATE)) AS d FROM search_responses),
day AS (
  SELECT product_id, count(*) AS n, count(DISTINCT cogs) AS distinct_costs,
         bool_or(cogs = 0) AS has_zero
  FROM costs, run WHERE date_key = run.d GROUP BY product_id
),
j AS (SELECT p.product_id, d.n, d.distinct_costs, d.has_zero FROM products p LEFT JOIN day d USING (product_id))
SELECT product_id, 'missing' AS problem, 0::BIGINT AS distinct_costs FROM j WHERE n IS NULL
UNION ALL SELECT product_id, 'null', distinct_costs FROM j WHERE n > 0 AND distinct_costs = 0
UNION ALL SELECT product_id, 'zero', distinct_costs FROM j WHERE has_zero
UNION ALL SELECT product_id, 'conflict', distinct_costs FROM j WHERE distinct_costs >= 2
