-- topic_message_counts: reference SQL (DuckDB dialect) over the tables registered as views.
SELECT topic, "partition", count(*) AS messages
FROM meter_messages
GROUP BY topic, "partition"
