-- Neighbouring fetches are joined value by value.
WITH page AS (SELECT DISTINCT * FROM indicator_pages WHERE json_valid(payload) AND json_array_length(payload) > 1),
head AS (SELECT fetch_id, indicator_id, fetched_at, pages FROM page WHERE page = 1 AND NOT regexp_full_match(indicator_id, '\s*') AND indicator_id NOT LIKE '%?'),
whole AS (
  SELECT *, lag(fetch_id) OVER (PARTITION BY indicator_id ORDER BY fetched_at, fetch_id) AS previous_fetch_id FROM head h
  WHERE (SELECT count(*) FROM page p WHERE p.fetch_id = h.fetch_id AND p.page BETWEEN 1 AND h.pages) = h.pages
),
listed AS (
  SELECT fetch_id, page, from_json(json_extract(payload, '$[1]'), '[{"country":{"value":"VARCHAR"},"date":"VARCHAR","value":"DOUBLE"}]') AS found
  FROM page WHERE fetch_id IN (SELECT fetch_id FROM whole)
),
placed AS (SELECT fetch_id, page, unnest(found) AS o, generate_subscripts(found, 1) AS pos FROM listed),
reading AS (
  SELECT fetch_id, o.country.value AS country, o.date AS date, o.value AS value FROM placed
  WHERE o.country.value IS NOT NULL AND o.date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY fetch_id, o.country.value, o.date ORDER BY page, pos) = 1
),
fresh AS (SELECT f.indicator_id, f.fetch_id, f.previous_fetch_id, r.country, r.date, r.value FROM whole f JOIN reading r USING (fetch_id) WHERE f.previous_fetch_id IS NOT NULL),
old AS (SELECT f.indicator_id, f.fetch_id, f.previous_fetch_id, r.country, r.date, r.value FROM whole f JOIN reading r ON r.fetch_id = f.previous_fetch_id)
SELECT indicator_id, fetch_id, previous_fetch_id, country, date, old.value AS old_value, fresh.value AS new_value
FROM fresh FULL JOIN old USING (indicator_id, fetch_id, previous_fetch_id, country, date)
WHERE old.value IS DISTINCT FROM fresh.value
