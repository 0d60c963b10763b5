SELECT
    folder,
    file_name,
    CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{') THEN line_text END::JSON AS fields
FROM landing_lines
WHERE regexp_matches(line_text, '[^\s\pZ]')
