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
s AS (SELECT text_id, count(*) AS lines, count(*) FILTER (WHERE regexp_matches(line, '^[ \t]*$')) AS blank_lines,
             count(*) FILTER (WHERE (regexp_matches(line, '^[IVX]+\.') OR starts_with(line, 'THE END'))) AS headings, sum(len(regexp_extract_all(line, '[^ \t]+'))) AS words,
             CAST(max(length(line)) AS INTEGER) AS max_line_chars
      FROM lines GROUP BY 1)
SELECT t.text_id, t.title, coalesce(s.lines, 0) AS lines, coalesce(s.blank_lines, 0) AS blank_lines,
       coalesce(s.headings, 0) AS headings, CAST(coalesce(s.words, 0) AS BIGINT) AS words, s.max_line_chars
FROM texts t LEFT JOIN s USING (text_id)
