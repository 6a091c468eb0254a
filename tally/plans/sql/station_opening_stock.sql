-- Lowest and highest balance of arrivals less departures, per station and day.
WITH t AS (
    SELECT start_station_id AS s, end_station_id AS e, split_part(starttime, '+', 1) AS start, split_part(stoptime, '+', 1) AS stop
    FROM (SELECT DISTINCT * EXCLUDE (seq) FROM bike_trips)
), x AS (
    SELECT s AS station_id, start AS moment, 1 AS d, 0 AS a FROM t WHERE stop > start AND s IS NOT NULL
    UNION ALL SELECT e, stop, 0, 1 FROM t WHERE stop > start AND e IS NOT NULL
), r AS (
    SELECT station_id, split_part(moment, ' ', 1) AS day, d, a,
           sum(a - d) OVER (PARTITION BY station_id, split_part(moment, ' ', 1) ORDER BY moment RANGE UNBOUNDED PRECEDING) AS balance
    FROM x
)
SELECT station_id, day, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals,
       CAST(greatest(-min(balance), 0) AS BIGINT) AS bikes_needed, CAST(greatest(max(balance), 0) AS BIGINT) AS docks_needed
FROM r GROUP BY station_id, day
