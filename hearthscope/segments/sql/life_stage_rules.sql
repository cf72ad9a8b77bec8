-- One row per rule and age band. Only family rules, which label whole households, have a priority.
SELECT *
FROM (VALUES
    ('extended_family', 6, 9, '35-49', 1),
    ('extended_family', 6, 9, '50+', 1),
    ('nuclear_family', 3, 9, '35-49', 2),
    ('starting_family', 3, 9, '25-34', 3),
    ('empty_nesters', 1, 2, '50+', NULL),
    ('housemates', 3, 5, '18-24', NULL),
    ('couples', 2, 2, '18-24', NULL),
    ('couples', 2, 2, '25-34', NULL),
    ('singles', 1, 1, '18-24', NULL)
) AS rules(segment, min_size, max_size, age_band, priority)
