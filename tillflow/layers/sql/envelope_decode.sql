SELECT "timestamp" AS kafka_timestamp, "partition", "offset", decode("value") AS raw_json
FROM topic_messages
