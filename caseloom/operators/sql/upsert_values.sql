WITH upserts AS (FROM value_feed WHERE op = 'upsert')
SELECT * FROM (WITH value_feed AS (FROM upserts) FROM {{merge_values}})
