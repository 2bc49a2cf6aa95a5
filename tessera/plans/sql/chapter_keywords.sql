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
),
h AS (SELECT text_id, line_no, line FROM lines WHERE (regexp_matches(line, '^[IVX]+\.') OR starts_with(line, 'THE END'))),
s AS (SELECT text_id, CAST(row_number() OVER w AS INTEGER) AS chapter_no, line AS title, line_no AS start_line, lead(line_no) OVER w AS end_line
      FROM h WINDOW w AS (PARTITION BY text_id ORDER BY line_no)),
c AS (SELECT *, count(*) OVER (PARTITION BY text_id) AS chapters FROM s WHERE end_line IS NOT NULL),
w AS (SELECT text_id, chapter_no, title, chapters, lower(unnest(regexp_extract_all(line, '[\p{L}\p{M}]+'))) AS word
      FROM c JOIN lines USING (text_id) WHERE line_no > start_line AND line_no < end_line),
n AS (SELECT text_id, chapter_no, title, chapters, word, count(*) AS n FROM w GROUP BY ALL),
v AS (SELECT *, round(n * ln(chapters / count(*) OVER (PARTITION BY text_id, word)), 6) AS weight FROM n),
r AS (SELECT text_id, chapter_no, title, CAST(row_number() OVER (PARTITION BY text_id, chapter_no ORDER BY weight DESC, word) AS INTEGER) AS rank, word, n, weight
      FROM v WHERE weight > 0)
SELECT * FROM r WHERE rank <= 10
