WITH attributed AS (
    SELECT *,
           unnest(['DELAY_CARRIER', 'DELAY_WEATHER', 'DELAY_NAS', 'DELAY_SECURITY',
                   'DELAY_LATE_AIRCRAFT']) AS cause,
           unnest([carrier_delay, weather_delay, nas_delay, security_delay,
                   late_aircraft_delay]) AS share
    FROM {{kept_flights}}
    WHERE cause_total > 0
)
SELECT op_unique_carrier AS carrier, month, cause, count(*) FILTER (share > 0) AS flights,
       count(*) FILTER (delay_code = cause) AS flights_led, sum(share) AS minutes,
       sum(share) / sum(cause_total) AS minute_share
FROM attributed
GROUP BY ALL
