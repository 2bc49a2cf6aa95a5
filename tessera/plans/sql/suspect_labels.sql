-- Scores by explicit sums over elements; the centre is the mean of each element.
WITH usable AS (
    SELECT row_number() OVER () AS row_id, upload_id, vec_id, label, embedding, len(embedding) AS dim
    FROM vectors
    WHERE label IS NOT NULL AND len(embedding) > 0
        AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))
), elements AS (
    SELECT row_id, label, dim, unnest(embedding) AS x, generate_subscripts(embedding, 1) AS i FROM usable
), centres AS (
    SELECT label, dim, i, avg(x) AS m FROM elements GROUP BY ALL
), scores AS (
    SELECT e.row_id, c.label, sum(e.x * c.m) AS score FROM elements e JOIN centres c USING (dim, i) GROUP BY ALL
), best AS (
    SELECT row_id, max(score) AS best_score FROM scores GROUP BY row_id
), judged AS (
    SELECT u.row_id, any_value(b.best_score) AS best_score,
        max(s.score) FILTER (s.label = u.label) AS own_score,
        min(s.label) FILTER (s.score > b.best_score - 1e-9) AS smallest
    FROM usable u JOIN scores s USING (row_id) JOIN best b USING (row_id) GROUP BY u.row_id
), named AS (
    SELECT upload_id, vec_id, label, own_score,
        CASE WHEN own_score > best_score - 1e-9 THEN label ELSE smallest END AS best_label, best_score
    FROM usable JOIN judged USING (row_id)
)
SELECT *, best_label <> label AS suspect FROM named
