-- Raw flights and updates together, normalised, with their reject reason and largest cause.
WITH reported AS (
    SELECT * FROM flights_raw UNION ALL BY NAME SELECT * FROM flight_updates
), normalised AS (
    SELECT * REPLACE (
               upper(trim(op_unique_carrier, ' ')) AS op_unique_carrier,
               upper(trim(origin, ' ')) AS origin,
               upper(trim(dest, ' ')) AS dest,
               upper(trim(cancellation_code, ' ')) AS cancellation_code,
               coalesce(carrier_delay, 0) AS carrier_delay,
               coalesce(weather_delay, 0) AS weather_delay,
               coalesce(nas_delay, 0) AS nas_delay,
               coalesce(security_delay, 0) AS security_delay,
               coalesce(late_aircraft_delay, 0) AS late_aircraft_delay),
           reported AS original
    FROM reported
), totalled AS (
    SELECT *,
           carrier_delay + weather_delay + nas_delay + security_delay + late_aircraft_delay
               AS cause_total,
           greatest(carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay)
               AS largest
    FROM normalised
)
SELECT *, {{reject_reason}} AS reject_reason,
       CASE largest
           WHEN 0 THEN NULL
           WHEN carrier_delay THEN 'DELAY_CARRIER'
           WHEN weather_delay THEN 'DELAY_WEATHER'
           WHEN nas_delay THEN 'DELAY_NAS'
           WHEN security_delay THEN 'DELAY_SECURITY'
           ELSE 'DELAY_LATE_AIRCRAFT'
       END AS delay_code,
       CASE cancellation_code
           WHEN 'A' THEN 'CANC_CARRIER'
           WHEN 'B' THEN 'CANC_WEATHER'
           WHEN 'C' THEN 'CANC_NAS'
           WHEN 'D' THEN 'CANC_SECURITY'
       END AS cancellation_label
FROM totalled
