-- Every chain of nodes from a root list down, of every length. Chains from the comunas are padded to the same depth.
WITH RECURSIVE chain AS (
    SELECT ronda, election, level AS top, level, code,
        if(level = 'regiones', [code], [NULL, NULL, NULL, code]) AS c,
        if(level = 'regiones', [name], [NULL, NULL, NULL, name]) AS d
    FROM listed_nodes WHERE parent_code IS NULL
    UNION ALL
    SELECT n.ronda, n.election, top, n.level, n.code, c || [n.code], d || [n.name]
    FROM chain JOIN listed_nodes n ON n.ronda = chain.ronda AND n.election = chain.election
        AND n.parent_level = chain.level AND n.parent_code = chain.code
)
SELECT ronda, election, top, level, code, level = if(election = 'participacion', 'locales', 'mesas') AS is_leaf,
    c[1] AS regiones_c, d[1] AS regiones_d, c[2] AS circ_senatorial_c, d[2] AS circ_senatorial_d,
    c[3] AS distritos_c, d[3] AS distritos_d, c[4] AS comunas_c, d[4] AS comunas_d,
    c[5] AS circ_electoral_c, d[5] AS circ_electoral_d, c[6] AS locales_c, d[6] AS locales_d,
    c[7] AS mesas_c, d[7] AS mesas_d,
    concat(c[1], '-', d[1], '-', c[4], '-', d[4], '-', c[5], '-', d[5], '.csv') AS file_name
FROM chain
