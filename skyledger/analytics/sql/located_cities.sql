-- The cities with usable coordinates. NaN needs its own test, as Parquet statistics leave it out.
SELECT * FROM cities WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT isnan(latitude + longitude)
