WITH pages AS (SELECT DISTINCT * FROM indicator_pages),
opened AS (
  SELECT indicator_id, fetch_id, fetched_at, json_extract_string(payload, '$[1][0].indicator.value') AS label
  FROM pages WHERE page = 1 AND json_valid(payload) AND json_array_length(payload) > 1
),
valid AS (
  SELECT *, row_number() OVER (PARTITION BY indicator_id ORDER BY fetched_at, fetch_id) AS age,
         row_number() OVER (PARTITION BY indicator_id ORDER BY fetched_at DESC, fetch_id DESC) AS youth
  FROM opened WHERE NOT regexp_full_match(indicator_id, '\s*') AND indicator_id NOT LIKE '%?'
),
created AS (SELECT *, row_number() OVER (ORDER BY fetched_at, fetch_id) AS id FROM valid WHERE age = 1),
stale AS (
  SELECT v.*, c.id AS previous_id, (SELECT count(*) FROM created) + row_number() OVER (ORDER BY c.id) AS id
  FROM created c JOIN valid v ON v.indicator_id = c.indicator_id AND v.youth = 1 AND v.fetch_id <> c.fetch_id
),
live AS (
  SELECT id, indicator_id, previous_id, fetch_id, label FROM stale
  UNION ALL
  SELECT id, indicator_id, NULL, fetch_id, label FROM created WHERE id NOT IN (SELECT previous_id FROM stale)
),
kept AS (
  SELECT p.fetch_id, count(*) AS n
  FROM pages p, unnest(from_json(json_extract(p.payload, '$[1]'), '[{"date":"VARCHAR","value":"DOUBLE"}]')) AS t(o)
  WHERE p.fetch_id IN (SELECT fetch_id FROM live) AND json_array_length(p.payload) > 1
    AND CAST(left(o.date, 4) AS INTEGER) BETWEEN 2012 AND 2017 AND o.value <> 0
  GROUP BY 1
)
SELECT id, indicator_id, previous_id, fetch_id, label, coalesce(n, 0) AS n_observations
FROM live LEFT JOIN kept USING (fetch_id)
