-- Minutes of late arrival by cause per carrier and month.
WITH d AS (SELECT DISTINCT * FROM flight_rows),
a AS (SELECT * FROM d
      WHERE regexp_full_match(CarrierDelay, '[+-]?[0-9]+(\.[0-9]+)?')
        AND regexp_full_match(WeatherDelay, '[+-]?[0-9]+(\.[0-9]+)?')
        AND regexp_full_match(NASDelay, '[+-]?[0-9]+(\.[0-9]+)?')
        AND regexp_full_match(SecurityDelay, '[+-]?[0-9]+(\.[0-9]+)?')
        AND regexp_full_match(LateAircraftDelay, '[+-]?[0-9]+(\.[0-9]+)?'))
SELECT Year, Month, upper(trim(UniqueCarrier)) AS carrier, count(*) AS attributed,
       sum(CAST(CarrierDelay AS DOUBLE)) AS carrier_min, sum(CAST(WeatherDelay AS DOUBLE)) AS weather_min,
       sum(CAST(NASDelay AS DOUBLE)) AS nas_min, sum(CAST(SecurityDelay AS DOUBLE)) AS security_min,
       sum(CAST(LateAircraftDelay AS DOUBLE)) AS late_aircraft_min
FROM a GROUP BY 1, 2, 3
