-- The one notice written after both landings.
SELECT 'spark_notification' AS topic, encode('new_data_available') AS value
