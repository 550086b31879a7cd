import datetime as dt
import os

from pyspark.sql import functions as F

from tripscope.schemas import MESSAGE
from tripscope.sources.topic import distinct_messages, publish_messages
from tripscope.streaming import pipeline


def test_publish_then_stream_back(spark, scratch):
    rows = [
        (0, 3, "7", '{"trip_id": "a"}', dt.datetime(2026, 3, 2, 0, 0, 1)),
        (0, 3, "7", '{"trip_id": "a"}', dt.datetime(2026, 3, 2, 0, 0, 1)),
        (1, 3, None, None, dt.datetime(2026, 3, 2, 0, 0, 2)),
    ]
    landed = spark.createDataFrame(rows, MESSAGE)
    messages = distinct_messages(landed)
    assert messages.count() == 2
    path = os.path.join(scratch, "topic")
    publish_messages(messages, path)
    stream = pipeline.read_message_stream(spark, path)
    assert stream.isStreaming
    query = pipeline.start_file_job(pipeline.topic_scan(stream), os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    query.awaitTermination()
    back = spark.read.parquet(os.path.join(scratch, "out"))
    assert sorted(map(tuple, back.select("msg_offset", "msg_key", "msg_value").collect()), key=repr) == sorted(
        [(0, "7", '{"trip_id": "a"}'), (1, None, None)], key=repr
    )
    assert back.where(F.col("msg_value").isNull()).count() == 1
