-- Products with a priority row on the first day of the run month.
SELECT product_id FROM products
WHERE product_id IN (SELECT product_id FROM priority
                     WHERE month_year = (SELECT date_trunc('month', max(CAST(fetched_at AS DATE))) FROM search_responses))
