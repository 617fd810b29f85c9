-- One row per level-3 category of each parsed tree fetch.
WITH ok AS (
  SELECT fetched_at, json_extract(body, '$.data.CategoryAllList') AS d
  FROM category_tree
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
),
c1 AS (
  SELECT fetched_at, unnest(from_json(json_extract(d, '$.categories'),
    '[{"id":"VARCHAR","identifier":"VARCHAR","name":"VARCHAR","child":[{"id":"VARCHAR","name":"VARCHAR","url":"VARCHAR",
       "child":[{"id":"VARCHAR","name":"VARCHAR","url":"VARCHAR"}]}]}]')) AS a
  FROM ok WHERE d IS NOT NULL AND json_type(d) <> 'NULL'
),
c2 AS (SELECT fetched_at, a.identifier AS main_category, unnest(a.child) AS b FROM c1),
c3 AS (SELECT fetched_at, main_category, b.name AS sub_category, unnest(b.child) AS c FROM c2)
SELECT fetched_at,
       CASE WHEN regexp_full_match(c.id, '-?[0-9]+') THEN TRY_CAST(c.id AS BIGINT) END AS category_id,
       c.name AS name, c.url AS url, main_category, sub_category
FROM c3
