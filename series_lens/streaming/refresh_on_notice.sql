-- Distinct messages carrying exactly the new-data token on the notification topic.
SELECT DISTINCT "partition", "offset", "timestamp"
FROM notices
WHERE topic = 'spark_notification' AND value = encode('new_data_available')
