SELECT count(*) AS archives
FROM imaging_files
WHERE length > 0 AND NOT regexp_matches(path, '(^|/)[_.]') AND ends_with(path, '.zip')
