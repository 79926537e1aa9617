-- The closing time is given in UTC, whatever the time zone of the connection.
SELECT * REPLACE (make_timestamp(epoch_us(closed_at)) AS closed_at) FROM support_tickets
