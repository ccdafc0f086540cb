WITH @messages
SELECT seq, topic, payload,
    CASE
        WHEN coalesce(payload, '') = '' THEN 'no_payload'
        WHEN body IS NULL THEN 'not_json_object'
        WHEN question IS NULL THEN 'bad_question'
        ELSE 'bad_attempt'
    END AS reason
FROM messages
WHERE NOT sound
