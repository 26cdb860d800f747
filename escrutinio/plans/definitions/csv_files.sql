-- Unit files split into rows of values. Cut at its quotes, a text's odd pieces lie outside of them;
-- there, commas and line ends are swapped for two control characters by which the text is then split.
WITH cut AS (
    SELECT *, string_split(regexp_replace(csv_text, '^\x{FEFF}', ''), '"') AS pieces FROM unit_files
), marked AS (
    SELECT *, array_to_string(list_transform(pieces, lambda piece, n: CASE
        WHEN n % 2 = 0 THEN chr(2) || piece
        WHEN piece = '' AND n BETWEEN 2 AND len(pieces) - 1 THEN '"'
        ELSE translate(piece, ',' || chr(10) || chr(13), chr(31) || chr(30) || chr(30))
    END), '') AS plain
    FROM cut
), split AS (
    SELECT *, [
        [nullif(cell, '') FOR cell IN string_split(replace(line, chr(2), ''), chr(31))]
        FOR line IN string_split(plain, chr(30)) IF line != ''
    ] AS lines
    FROM marked
)
SELECT ronda, election, file_name,
    CASE
        WHEN len(pieces) % 2 = 0 OR list_max([len(line) FOR line IN lines]) > len(lines[1]) THEN 'damaged'
        WHEN len(lines) = 0 THEN 'empty'
        WHEN len(lines) = 1 THEN 'header_only'
        WHEN list_min([len(line) FOR line IN lines]) < len(lines[1]) THEN 'short'
        ELSE 'ok'
    END AS status,
    if(status = 'damaged', NULL, lines[1]) AS labels,
    if(status = 'damaged', [], lines[2:]) AS records
FROM split
