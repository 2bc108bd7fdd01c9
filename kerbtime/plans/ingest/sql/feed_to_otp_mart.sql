WITH trip_updates AS {{ingest_trip_updates}}
SELECT * FROM {{mart_otp_summary}}
