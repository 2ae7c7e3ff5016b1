-- Observations of 2012-2017 whose value is neither null nor 0.
WITH p AS (SELECT DISTINCT ON (fetch_id, page) * FROM indicator_pages WHERE json_valid(payload)),
a AS (SELECT fetch_id, page, indicator_id,
             from_json(json_extract(payload, '$[1]'), '[{"country":{"value":"VARCHAR"},"date":"VARCHAR","value":"DOUBLE"}]') AS arr
      FROM p WHERE json_array_length(payload) > 1),
o AS (SELECT fetch_id, page, indicator_id, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS pos, unnest(arr) AS o FROM a),
rows AS (SELECT fetch_id, page, indicator_id, pos, o.country.value AS country, o.date AS date,
                TRY_CAST(substr(o.date, 1, 4) AS INTEGER) AS year, o.value AS value FROM o)
SELECT fetch_id, page, pos, indicator_id, country, date, year, value FROM rows
WHERE year BETWEEN 2012 AND 2017 AND value IS NOT NULL AND value <> 0
