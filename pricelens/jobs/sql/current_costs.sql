-- Distinct product costs of the run day.
SELECT DISTINCT product_id, cogs
FROM costs
WHERE date_key = (SELECT max(CAST(fetched_at AS DATE)) FROM search_responses)
