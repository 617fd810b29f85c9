-- Products listed more than once in a priority month, with their distinct tags.
SELECT product_id, month_year, count(*) AS rows,
       list_sort(list_distinct(list(pareto_tag) FILTER (WHERE pareto_tag IS NOT NULL))) AS tags,
       count(DISTINCT pareto_tag) > 1 AS conflicting
FROM priority
GROUP BY product_id, month_year
HAVING count(*) > 1
