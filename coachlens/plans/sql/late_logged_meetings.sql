SELECT id, coach_met_with_c, date_time_c, createddate,
       (epoch_us(createddate) - epoch_us(date_time_c)) / 86400000000.0 AS lag_days
FROM crm_meetings
WHERE date_time_c IS NOT NULL AND createddate > date_time_c + INTERVAL 14 DAY
