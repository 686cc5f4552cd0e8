WITH RECURSIVE timetable AS MATERIALIZED (
    SELECT fl_date, origin, dest, crs_dep_time - 40 * floor(crs_dep_time / 100)::INT AS departure,
           departure + crs_elapsed_time AS arrival
    FROM {{judged_flights}}
    WHERE reject_reason IS NULL AND cancelled = 0 AND fl_date IS NOT NULL
      AND crs_dep_time IS NOT NULL AND crs_elapsed_time > 0
), journeys AS (
    SELECT fl_date, origin AS hub, dest AS airport, arrival
    FROM timetable
    WHERE origin = (SELECT origin FROM timetable GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
    UNION
    SELECT j.fl_date, j.hub, t.dest, t.arrival
    FROM journeys j
    JOIN timetable t
        ON t.fl_date = j.fl_date AND t.origin = j.airport AND t.departure >= j.arrival + 30
)
SELECT fl_date, airport, hub, min(arrival) AS arrival_minute
FROM journeys
WHERE airport <> hub
GROUP BY ALL
