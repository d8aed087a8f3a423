-- Visits with a position in range.
SELECT * FROM {visited} WHERE abs(lat_dd) <= 90 AND abs(long_dd) <= 180
