WITH folders AS (
    SELECT DISTINCT array_to_string(string_split(path, '/')[1:depth], '/') AS folder
    FROM (SELECT path, unnest(range(1, len(string_split(path, '/')))) AS depth FROM imaging_files)
), requests AS (
    SELECT path AS request FROM imaging_files
    UNION SELECT folder FROM folders
    UNION SELECT split_part(path, '::', 1) FROM image_catalog
)
SELECT request,
       CASE WHEN request IN (SELECT folder FROM folders) THEN 'folder'
            WHEN request NOT IN (SELECT path FROM imaging_files) THEN 'not_found'
            WHEN regexp_matches(request, '[.]([zZ][iI][pP]|[dD][cC][mM])$') THEN 'file'
            ELSE 'bad_extension' END AS outcome
FROM requests
