import json
from datetime import date

import pytest
from tests.samples import at, make_df, values
from usagelake.sources.api_pages import parse_page_records
from usagelake.sources.message_log import KafkaLog, to_log_records


def test_api_records_are_parsed_only_from_arrays_of_objects(spark):
    bodies = [
        '[{"id": "\\u00e9", "ID": "other"}, {"id": 7}, {}]',
        '{"id": "1"}',
        '[{"id": "2"}, null]',
        "[[]]",
        None,
    ]
    pages_df = make_df(
        spark, "user_api_pages", *((1, "url", at("01-01"), body) for body in bodies)
    )
    assert values(parse_page_records(pages_df, ["id"]), "id") == [None, "7", "é"]


def test_kafka_records_match_archived_log_schema(spark):
    log = KafkaLog(spark, "broker.example:9092", {"maxOffsetsPerTrigger": "5"})
    assert log.source_options(["a", "b"]) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        "maxOffsetsPerTrigger": "5",
    }
    kafka_df = make_df(
        spark,
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP",
    )
    assert dict(to_log_records(kafka_df).dtypes) == dict(
        make_df(spark, "stream_records").dtypes
    )
