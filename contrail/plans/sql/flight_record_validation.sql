-- Rows per validation failure over all raw records, with 'valid' and 'repeated' (extra copies).
WITH r AS (
  SELECT try_cast(CAST(Year AS VARCHAR) || '-' || CAST(Month AS VARCHAR) || '-' || CAST(DayofMonth AS VARCHAR) AS DATE) IS NULL
           AS bad_date,
         (coalesce(NOT (DepTime = 'NA' OR regexp_full_match(DepTime, '-?[0-9]+')), false)
             OR coalesce(NOT (ArrTime = 'NA' OR regexp_full_match(ArrTime, '-?[0-9]+')), false)
             OR coalesce(NOT (ActualElapsedTime = 'NA' OR regexp_full_match(ActualElapsedTime, '-?[0-9]+')), false)
             OR coalesce(NOT (CRSElapsedTime = 'NA' OR regexp_full_match(CRSElapsedTime, '-?[0-9]+')), false)
             OR coalesce(NOT (AirTime = 'NA' OR regexp_full_match(AirTime, '-?[0-9]+')), false)
             OR coalesce(NOT (ArrDelay = 'NA' OR regexp_full_match(ArrDelay, '-?[0-9]+')), false)
             OR coalesce(NOT (DepDelay = 'NA' OR regexp_full_match(DepDelay, '-?[0-9]+')), false)
             OR coalesce(NOT (TaxiIn = 'NA' OR regexp_full_match(TaxiIn, '-?[0-9]+')), false)
             OR coalesce(NOT (TaxiOut = 'NA' OR regexp_full_match(TaxiOut, '-?[0-9]+')), false)
             OR coalesce(NOT (CarrierDelay = 'NA' OR regexp_full_match(CarrierDelay, '-?[0-9]+')), false)
             OR coalesce(NOT (WeatherDelay = 'NA' OR regexp_full_match(WeatherDelay, '-?[0-9]+')), false)
             OR coalesce(NOT (NASDelay = 'NA' OR regexp_full_match(NASDelay, '-?[0-9]+')), false)
             OR coalesce(NOT (SecurityDelay = 'NA' OR regexp_full_match(SecurityDelay, '-?[0-9]+')), false)
             OR coalesce(NOT (LateAircraftDelay = 'NA' OR regexp_full_match(LateAircraftDelay, '-?[0-9]+')), false)) AS unparsed_number,
         NOT EXISTS (SELECT 1 FROM airports a WHERE a.iata = upper(trim(f.Origin)))
           OR NOT EXISTS (SELECT 1 FROM airports a WHERE a.iata = upper(trim(f.Dest))) AS unknown_airport,
         coalesce(f.Origin <> upper(trim(f.Origin)) OR f.Dest <> upper(trim(f.Dest)), false) AS untidy_code
  FROM flight_rows f),
c AS (
  SELECT 'bad_date' AS reason, count(*) FILTER (WHERE bad_date) AS n FROM r
  UNION ALL SELECT 'unparsed_number', count(*) FILTER (WHERE unparsed_number) FROM r
  UNION ALL SELECT 'unknown_airport', count(*) FILTER (WHERE unknown_airport) FROM r
  UNION ALL SELECT 'untidy_code', count(*) FILTER (WHERE untidy_code) FROM r
  UNION ALL SELECT 'valid', count(*) FILTER (WHERE NOT (bad_date OR unparsed_number OR unknown_airport OR untidy_code)) FROM r
  UNION ALL SELECT 'repeated', (SELECT count(*) FROM flight_rows) - (SELECT count(*) FROM (SELECT DISTINCT * FROM flight_rows)))
SELECT reason, CAST(n AS BIGINT) AS n_rows FROM c
