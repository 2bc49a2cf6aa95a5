WITH r AS (SELECT vec_id, upload_id, CAST(embedding AS VARCHAR) AS v FROM vectors WHERE vec_id IS NOT NULL)
SELECT vec_id, count(*) AS rows, count(DISTINCT upload_id) AS uploads, count(DISTINCT coalesce(v, '<null>')) AS versions,
       count(DISTINCT coalesce(v, '<null>')) > 1 AS changed
FROM r GROUP BY 1 HAVING count(*) >= 2
