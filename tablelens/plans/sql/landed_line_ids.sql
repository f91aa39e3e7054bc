SELECT row_number() OVER (ORDER BY file_name, line_no)::BIGINT AS id, file_name, line_no, line
FROM contact_lines
WHERE line_no > 1
