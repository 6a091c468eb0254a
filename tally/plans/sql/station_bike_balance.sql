-- Departures, arrivals and bikes moved without a rider, per station.
WITH t AS (
    SELECT * EXCLUDE (seq), min(seq) AS seq FROM bike_trips GROUP BY ALL
), f AS (
    SELECT start_station_id AS s, end_station_id AS e,
           lag(end_station_id) OVER (PARTITION BY bikeid ORDER BY split_part(starttime, '+', 1), seq) AS p
    FROM t
), x AS (
    SELECT s AS station_id, 1 AS d, 0 AS a, CAST(coalesce(p <> s, false) AS INT) AS i, 0 AS o FROM f
    UNION ALL SELECT e, 0, 1, 0, 0 FROM f
    UNION ALL SELECT p, 0, 0, 0, 1 FROM f WHERE p <> s
)
SELECT station_id, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals,
       CAST(sum(i) AS BIGINT) AS moved_in, CAST(sum(o) AS BIGINT) AS moved_out
FROM x WHERE station_id IS NOT NULL GROUP BY station_id
