SELECT count(DISTINCT path) AS paths,
       count(DISTINCT split_part(path, '::', 1)) AS zipfiles,
       count(DISTINCT rowid) AS rowids,
       count(*) AS records
FROM image_catalog
