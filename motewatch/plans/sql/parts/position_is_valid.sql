-- Whether a row is on the globe and not at 0, 0.
abs(latitude) < 90 AND abs(longitude) < 180 AND NOT (latitude = 0 AND longitude = 0)
