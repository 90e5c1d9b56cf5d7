SELECT change_id, server_name AS msg_key,
    -- Merging into an empty object leaves out the null fields.
    json_merge_patch('{}', json_object(
        'id', change_id, 'server_name', server_name, 'type', change_type,
        'namespace', page_namespace, 'bot', bot, 'title', title, 'user', user_name,
        'timestamp', epoch_seconds
    ))::VARCHAR AS msg_value
FROM change_events
WHERE contains(server_name, 'lorepedia.example') AND change_type = 'edit' AND page_namespace = 0
