-- The first 20 app loads in a fixed total order.
SELECT event, time, initiator_id, device_type, derived_tstamp_day
FROM app_loaded
ORDER BY time ASC NULLS LAST, initiator_id ASC NULLS LAST, device_type ASC NULLS LAST, derived_tstamp_day ASC NULLS LAST
LIMIT 20
