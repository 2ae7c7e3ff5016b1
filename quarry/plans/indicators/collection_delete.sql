-- Deleting ids 2, 1, 2 and 1000000 in that order from a fresh import.
WITH p AS (SELECT DISTINCT ON (fetch_id, page) * FROM indicator_pages),
firsts AS (
  SELECT indicator_id, fetch_id, fetched_at, json_extract_string(payload, '$[1][0].indicator.value') AS label
  FROM p WHERE page = 1 AND json_valid(payload) AND json_array_length(payload) > 1
    AND NOT regexp_matches(indicator_id, '^\s*$') AND NOT ends_with(indicator_id, '?')),
chosen AS (SELECT * FROM firsts f WHERE NOT EXISTS (
  SELECT 1 FROM firsts g WHERE g.indicator_id = f.indicator_id
    AND (g.fetched_at < f.fetched_at OR (g.fetched_at = f.fetched_at AND g.fetch_id < f.fetch_id)))),
catalog AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY fetched_at, fetch_id) AS BIGINT) AS id, indicator_id AS indicator, label, fetch_id,
                   TIMESTAMPTZ '2024-01-01 00:00:00+00' AS creation_time FROM chosen),
raw AS (SELECT c.id AS collection_id, p.page,
               from_json(json_extract(p.payload, '$[1]'), '[{"country":{"value":"VARCHAR"},"date":"VARCHAR","value":"DOUBLE"}]') AS arr
        FROM p JOIN catalog c ON c.fetch_id = p.fetch_id WHERE json_valid(p.payload) AND json_array_length(p.payload) > 1),
flat AS (SELECT collection_id, page, generate_subscripts(arr, 1) AS pos, unnest(arr) AS o FROM raw),
obs AS (SELECT collection_id, CAST(ROW_NUMBER() OVER (PARTITION BY collection_id ORDER BY page, pos) AS BIGINT) AS position,
               o.country.value AS country, TRY_CAST(substr(o.date, 1, 4) AS INTEGER) AS year, o.value AS value
        FROM flat WHERE TRY_CAST(substr(o.date, 1, 4) AS INTEGER) BETWEEN 2012 AND 2017 AND o.value IS NOT NULL AND o.value <> 0)
SELECT r.position, r.id,
       CASE WHEN r.id IN (SELECT id FROM catalog)
             AND NOT EXISTS (SELECT 1 FROM (VALUES (1, 2), (2, 1), (3, 2), (4, 1000000)) q(position, id)
                             WHERE q.id = r.id AND q.position < r.position)
            THEN 'removed' ELSE 'not_found' END AS status
FROM (VALUES (1, 2), (2, 1), (3, 2), (4, 1000000)) r(position, id)
