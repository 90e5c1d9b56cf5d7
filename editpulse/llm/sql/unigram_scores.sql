-- Every column of language_scores but the last, which needs the suffix tree.
WITH tokens AS (
    SELECT doc_id, unnest(list_append(regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'), '')) AS token
    FROM documents),
counts AS (SELECT token, count(*) AS c FROM tokens ANTI JOIN held_out USING (doc_id) GROUP BY token),
totals AS (SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id,
       doc_id IN (FROM held_out) AS held_out,
       count(*) AS n_tokens,
       count(c) AS n_known,
       (SELECT n FROM totals) AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1) / (SELECT n + 0.1 * (v + 1) FROM totals))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id
