WITH lines AS (
  SELECT text_id, CAST(i - 1 AS BIGINT) AS line_no, parts[i] AS line
  FROM (
    SELECT text_id, regexp_split_to_array(body, '\r\n|\r|\n') AS parts,
           CASE WHEN body = '' THEN 0
                WHEN regexp_matches(body, '(\r\n|\r|\n)$') THEN len(regexp_split_to_array(body, '\r\n|\r|\n')) - 1
                ELSE len(regexp_split_to_array(body, '\r\n|\r|\n')) END AS n
    FROM texts WHERE body IS NOT NULL
  ), generate_series(1, greatest(n, 1)) AS g(i)
  WHERE i <= n
)
SELECT text_id, line_no, line FROM lines WHERE (regexp_matches(line, '^[IVX]+\.') OR starts_with(line, 'THE END'))
