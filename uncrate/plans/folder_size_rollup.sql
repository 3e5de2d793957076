WITH beneath AS (
    SELECT *, unnest(range(len(string_split(path, '/')))) AS depth
    FROM store_listing
)
SELECT coalesce(array_to_string(string_split(path, '/')[1:depth], '/'), '') AS folder,
       CAST(depth AS INTEGER) AS depth,
       count(*) AS n_files,
       count(*) FILTER (ends_with(path, '.zip')) AS n_archives,
       CAST(sum(length) AS BIGINT) AS total_bytes,
       max(modification_time) AS last_modified
FROM beneath
GROUP BY ALL
