WITH members AS (
    SELECT server_name, user_name, count(*) OVER (PARTITION BY server_name) AS editors
    FROM article_edits
    WHERE NOT bot AND user_name <> '' AND server_name IS NOT NULL
    GROUP BY server_name, user_name
)
SELECT a.server_name AS domain_a, b.server_name AS domain_b, a.editors AS editors_a,
    b.editors AS editors_b, count(*) AS shared_editors,
    count(*) / (a.editors + b.editors - count(*)) AS jaccard
FROM members AS a JOIN members AS b ON a.user_name = b.user_name AND a.server_name < b.server_name
GROUP BY a.server_name, b.server_name, a.editors, b.editors
HAVING count(*) >= 2
