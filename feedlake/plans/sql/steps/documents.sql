-- Each response once, with its body as `doc` if that is a complete JSON object.
SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS doc
FROM (SELECT DISTINCT * FROM responses)
