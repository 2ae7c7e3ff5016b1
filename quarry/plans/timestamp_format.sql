-- Landing times as ISO text.
SELECT fetch_id, page, strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS fetched_at FROM indicator_pages
