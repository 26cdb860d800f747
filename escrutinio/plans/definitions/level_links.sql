-- Each level below the regions, with the level above it and the word by which addresses name that.
SELECT * FROM (VALUES
    ('circ_senatorial', 'regiones', 'byregion'),
    ('distritos', 'circ_senatorial', 'bycirc_senatorial'),
    ('comunas', 'distritos', 'bydistrito'),
    ('circ_electoral', 'comunas', 'bycomuna'),
    ('locales', 'circ_electoral', 'bycirc_electoral'),
    ('mesas', 'locales', 'bylocales')
) AS links(level, parent_level, parent_word)
