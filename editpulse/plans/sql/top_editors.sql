WITH users AS (
    SELECT server_name, if(bot, 'Bots', 'Humans') AS editor, user_name, count(*) AS edits,
        count(DISTINCT title) AS page_count
    FROM article_edits
    WHERE user_name <> '' AND bot IS NOT NULL
    GROUP BY ALL
)
SELECT server_name, editor,
    row_number() OVER (PARTITION BY server_name, editor ORDER BY edits DESC, user_name)::INTEGER
        AS place,
    user_name, edits, page_count,
    edits / sum(edits) OVER (PARTITION BY server_name, editor) AS share
FROM users
QUALIFY place <= 10
