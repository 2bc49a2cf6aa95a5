WITH p AS (
  SELECT post_id, received_at, body, coalesce(body <> '' AND json_valid(body), false) AS parses FROM result_posts
),
r AS (
  SELECT post_id, received_at,
    CASE WHEN NOT parses THEN 'not_json'
         WHEN json_type(body) <> 'OBJECT' OR coalesce(json_type(body, '$.data'), '') <> 'ARRAY' THEN 'no_data'
         WHEN NOT coalesce(list_bool_and(list_transform(CAST(json_extract(body, '$.data[*]') AS JSON[]),
                  lambda e: json_type(e) = 'OBJECT' AND json_exists(e, '$.values'))), true) THEN 'bad_element'
    END AS reason
  FROM p
)
SELECT post_id, received_at, reason FROM r WHERE reason IS NOT NULL
