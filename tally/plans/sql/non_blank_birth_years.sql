-- Trips whose birth year is filled in.
SELECT seq, birth_year FROM bike_trips WHERE birth_year <> ''
