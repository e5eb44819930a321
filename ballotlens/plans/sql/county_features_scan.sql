SELECT feature_id, properties.County AS county_name, geometry."type" AS geometry_type,
       geometry.coordinates AS geometry
FROM county_shapes
