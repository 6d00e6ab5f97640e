-- The worklist rows with a usable point.
SELECT * FROM address_worklist WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
