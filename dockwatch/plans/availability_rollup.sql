-- Availability rollup for the runs from :first_run to :last_run (one run when they are equal): every
-- station ever loaded, with the twelve five-minute marks ending at each run hour, and mechanical
-- (type "1") and electric (type "2") rows counted at exactly each mark, zero when none.
-- Both parameters are run clocks; the run hour is the clock truncated to the hour.
WITH list_stations AS (
  SELECT DISTINCT station_id FROM stations
),
grid AS (
  SELECT s.station_id, m.ingestion_time
  FROM list_stations s
  LATERAL VIEW explode(sequence(date_trunc('HOUR', :first_run) - INTERVAL 55 MINUTES,
                                date_trunc('HOUR', :last_run), INTERVAL 5 MINUTES)) m AS ingestion_time
),
counts AS (
  SELECT station_id, ingestion_time,
         count_if(vehicle_type_id = '1') AS nb_bikes_available_mechanic,
         count_if(vehicle_type_id = '2') AS nb_bikes_available_electric
  FROM capacity
  WHERE vehicle_type_id IN ('1', '2')
    AND ingestion_time BETWEEN date_trunc('HOUR', :first_run) - INTERVAL 55 MINUTES AND date_trunc('HOUR', :last_run)
  GROUP BY station_id, ingestion_time
)
SELECT g.station_id, g.ingestion_time,
       coalesce(c.nb_bikes_available_mechanic, 0) AS nb_bikes_available_mechanic,
       coalesce(c.nb_bikes_available_electric, 0) AS nb_bikes_available_electric,
       coalesce(c.nb_bikes_available_mechanic, 0) + coalesce(c.nb_bikes_available_electric, 0) AS nb_bikes_available
FROM grid g
LEFT JOIN counts c ON g.station_id = c.station_id AND g.ingestion_time = c.ingestion_time
ORDER BY g.station_id, g.ingestion_time DESC
