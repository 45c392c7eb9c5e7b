SELECT
    *,
    CASE
        WHEN list_bool_and(list_append(list_transform(items, lambda i: coalesce(json_type(i), '') = 'OBJECT'), true))
        THEN items
    END AS records
FROM (
    SELECT *, CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]') END AS items
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM feed_polls)
)
