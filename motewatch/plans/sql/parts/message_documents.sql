-- Each message with its text, and with `doc` if that text is a JSON object.
SELECT *, CASE WHEN json_valid(payload) THEN
    CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END
END AS doc
FROM (SELECT *, try(decode(msg_value)) AS payload FROM topic_messages)
