-- The sales region of each known state.
SELECT region_name, unnest(states) AS state FROM (VALUES
    ('West', ['Maharashtra', 'Gujarat', 'Rajasthan', 'Goa']),
    ('North', ['Delhi', 'Haryana', 'Punjab', 'Uttar Pradesh', 'Uttarakhand']),
    ('South', ['Tamil Nadu', 'Telangana', 'Andhra Pradesh', 'Kerala', 'Karnataka']),
    ('East', ['West Bengal', 'Odisha', 'Bihar', 'Jharkhand', 'Assam']),
    ('Central', ['Madhya Pradesh', 'Chhattisgarh'])
) AS known(region_name, states)
