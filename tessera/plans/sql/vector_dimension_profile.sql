SELECT CAST(len(embedding) AS INTEGER) AS dim, count(*) AS rows, count(DISTINCT vec_id) AS distinct_ids, count(DISTINCT upload_id) AS uploads
FROM vectors GROUP BY 1
