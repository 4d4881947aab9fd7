-- Archive rows with the gateway's defaults filled in.
SELECT id, coalesce(type, '') AS type, coalesce(title, '') AS title, coalesce(namespace, 0) AS namespace,
       coalesce(comment, '') AS comment, coalesce(parsedcomment, '') AS parsedcomment,
       coalesce("timestamp", 0) AS "timestamp", coalesce("user", '') AS "user", coalesce(bot, false) AS bot,
       coalesce(server_url, '') AS server_url, coalesce(server_name, '') AS server_name,
       coalesce(server_script_path, '') AS server_script_path, coalesce(wiki, '') AS wiki,
       coalesce(minor, false) AS minor, coalesce(patrolled, false) AS patrolled,
       {'old': length.old, 'new': length.new} AS length,
       {'old': revision.old, 'new': revision.new} AS revision,
       log_id, log_type, coalesce(log_action, '') AS log_action, log_params, log_action_comment,
       {'uri': coalesce(meta.uri, ''), 'request_id': coalesce(meta.request_id, ''), 'id': coalesce(meta.id, ''),
        'dt': coalesce(meta.dt, ''), 'domain': coalesce(meta.domain, ''), 'stream': coalesce(meta.stream, ''),
        'topic': coalesce(meta.topic, ''), 'partition': coalesce(meta."partition", 0),
        'offset': coalesce(meta."offset", 0)} AS meta
FROM change_archive
