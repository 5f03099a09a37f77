-- Landed lines containing 'header' (case-sensitive).
SELECT path, line_no, line FROM log_lines WHERE contains(line, 'header')
