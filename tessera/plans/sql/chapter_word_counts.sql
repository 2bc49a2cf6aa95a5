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
c AS (SELECT * FROM s WHERE end_line IS NOT NULL)
SELECT c.text_id, c.chapter_no, c.title, CAST(c.end_line - c.start_line - 1 AS BIGINT) AS lines,
       CAST(coalesce((SELECT sum(len(regexp_extract_all(l.line, '[^ \t]+'))) FROM lines l
                      WHERE l.text_id = c.text_id AND l.line_no > c.start_line AND l.line_no < c.end_line), 0) AS BIGINT) AS words
FROM c
