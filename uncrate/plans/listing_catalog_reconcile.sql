WITH listed AS (
    SELECT path AS zipfile, modification_time
    FROM store_listing
    WHERE length > 0 AND NOT regexp_matches(path, '(^|/)[_.]') AND ends_with(path, '.zip')
), loaded AS (
    SELECT split_part(path, '::', 1) AS zipfile, max(ingested_at) AS last_ingested, count(DISTINCT path) AS n_paths
    FROM image_catalog
    WHERE contains(path, '::')
    GROUP BY zipfile
)
SELECT zipfile,
       CASE WHEN last_ingested IS NULL THEN 'not_loaded'
            WHEN modification_time IS NULL THEN 'gone'
            WHEN modification_time > last_ingested THEN 'stale'
            ELSE 'current' END AS state,
       modification_time,
       last_ingested,
       coalesce(n_paths, 0) AS n_paths
FROM listed FULL JOIN loaded USING (zipfile)
