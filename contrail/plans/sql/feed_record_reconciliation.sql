-- Flights whose final feed state disagrees with an on-time record of the same date, carrier, flight number and origin.
WITH m AS (SELECT DISTINCT ON (report_id) * FROM delay_reports),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY flight_id
                                                     ORDER BY event_time DESC, received_at DESC, report_id DESC) AS rn
                       FROM m) WHERE rn = 1),
f AS (SELECT flight_id, flight_date, upper(trim(status)) AS status, dep_delay, arr_delay, sched_dep,
             upper(trim(carrier)) AS carrier, flight_num, upper(trim(origin)) AS origin, upper(trim(dest)) AS dest
      FROM cur),
r AS (SELECT DISTINCT
             try_cast(CAST(Year AS VARCHAR) || '-' || CAST(Month AS VARCHAR) || '-' || CAST(DayofMonth AS VARCHAR) AS DATE)
               AS flight_date,
             upper(trim(UniqueCarrier)) AS carrier, FlightNum AS flight_num, upper(trim(Origin)) AS origin,
             upper(trim(Dest)) AS record_dest, CRSDepTime AS record_crs_dep_time,
             CASE WHEN regexp_full_match(DepDelay, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(DepDelay AS DOUBLE) END
               AS recorded_dep_delay,
             CASE WHEN regexp_full_match(ArrDelay, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(ArrDelay AS DOUBLE) END
               AS recorded_arr_delay,
             Cancelled AS recorded_cancelled, Diverted AS recorded_diverted
      FROM flight_rows),
j AS (SELECT *, list_filter([
        CASE WHEN coalesce((status = 'CANCELLED') <> (recorded_cancelled = 1), false) THEN 'cancellation' END,
        CASE WHEN coalesce((status = 'DIVERTED') <> (recorded_diverted = 1), false) THEN 'diversion' END,
        CASE WHEN coalesce(dest <> record_dest, false) THEN 'route' END,
        CASE WHEN coalesce(status IN ('DEPARTED', 'ARRIVED', 'DIVERTED') AND recorded_cancelled <> 1
                           AND CAST(dep_delay AS DOUBLE) IS DISTINCT FROM recorded_dep_delay, false)
             THEN 'departure_delay' END,
        CASE WHEN coalesce(status = 'ARRIVED' AND recorded_cancelled <> 1 AND recorded_diverted = 0
                           AND CAST(arr_delay AS DOUBLE) IS DISTINCT FROM recorded_arr_delay, false)
             THEN 'arrival_delay' END], lambda x: x IS NOT NULL) AS disagreements
      FROM f JOIN r USING (flight_date, carrier, flight_num, origin))
SELECT flight_id, flight_date, carrier, flight_num, origin, dest AS reported_dest, record_dest, sched_dep,
       record_crs_dep_time, status AS reported_status, dep_delay AS reported_dep_delay, recorded_dep_delay,
       arr_delay AS reported_arr_delay, recorded_arr_delay, recorded_cancelled, recorded_diverted, disagreements
FROM j WHERE len(disagreements) > 0
