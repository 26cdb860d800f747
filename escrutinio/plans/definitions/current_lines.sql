-- The lines of the current result documents.
SELECT * FROM result_lines WHERE is_current
