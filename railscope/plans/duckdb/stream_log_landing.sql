-- Landed lines that hold a character other than space, tab, CR or LF.
SELECT path, line_no, line FROM log_lines WHERE regexp_matches(line, '[^ \t\r\n]')
