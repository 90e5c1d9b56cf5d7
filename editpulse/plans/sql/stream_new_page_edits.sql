WITH articles AS (
    SELECT *
    FROM change_events
    WHERE contains(server_name, 'lorepedia.example') AND page_namespace = 0 AND title <> ''
        AND epoch_seconds BETWEEN 0 AND 4000000000
)
SELECT server_name, title, creation.change_id AS creation_id, edit.change_id AS edit_id,
    to_timestamp(creation.epoch_seconds) AS created_at,
    edit.epoch_seconds - creation.epoch_seconds AS seconds_after, edit.bot
FROM articles AS creation JOIN articles AS edit USING (server_name, title)
WHERE creation.change_type = 'new' AND edit.change_type = 'edit'
    AND seconds_after BETWEEN 0 AND 3600
