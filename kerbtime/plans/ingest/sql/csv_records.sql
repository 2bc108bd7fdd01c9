-- The archived timetable lines after the header, split into fields; an empty field is null.
SELECT archive_year, file_name, line_no,
       list_transform(
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
       ) AS fields
FROM static_files
WHERE line_no <> 1
