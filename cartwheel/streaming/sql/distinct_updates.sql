-- Each change of the log once.
SELECT DISTINCT * FROM order_updates
