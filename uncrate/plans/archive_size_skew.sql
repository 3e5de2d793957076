SELECT CASE WHEN contains(path, '/') THEN split_part(path, '/', 1) ELSE '' END AS top_folder,
       count(*) AS n_archives,
       CAST(sum(length) AS BIGINT) AS total_bytes,
       median(length) AS median_bytes,
       max(length) AS max_bytes,
       first(path ORDER BY length DESC, path) AS largest_archive,
       max(length) / median(length) AS skew
FROM store_listing
WHERE length > 0 AND NOT regexp_matches(path, '(^|/)[_.]') AND ends_with(path, '.zip')
GROUP BY top_folder
