-- The gateway's log lines that are not blank; "call" is null unless the line is a JSON object.
SELECT *, CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{') THEN line_text END AS call
FROM api_call_lines
WHERE regexp_matches(line_text, '\S')
