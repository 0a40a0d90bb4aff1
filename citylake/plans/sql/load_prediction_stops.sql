-- The keyed stop map after merging one delivery into an empty map: one row per tag.
SELECT tag, id, longitude, latitude, name FROM prediction_stops
