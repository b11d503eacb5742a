-- The display labels of the known categories.
SELECT * FROM (VALUES
    ('industrial-machinery', 'Industrial Machinery'),
    ('electronics-components', 'Electronics Components'),
    ('textile-fabric', 'Textile & Fabric'),
    ('agriculture-equipment', 'Agriculture Equipment'),
    ('construction-materials', 'Construction Materials')
) AS known(category, display_name)
