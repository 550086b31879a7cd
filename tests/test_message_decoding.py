"""Message decoders against plain-Python readings of the landed topic."""

import pytest

from tests import plain_model
from tripscope.plans import topic_jobs


@pytest.fixture(scope="module")
def landed(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = spark.read.parquet(f"{folder}/trip_messages.parquet").select(
        "topic_partition", "msg_offset", "msg_value"
    ).collect()
    return folder, {(r[0], r[1]): r[2] for r in rows}


def test_strict_decode(spark, landed):
    folder, messages = landed
    got = {(r["topic_partition"], r["msg_offset"]): r for r in topic_jobs.strict_message_decode(spark, folder).collect()}
    assert got.keys() == messages.keys()
    decoded = 0
    for key, value in messages.items():
        want = plain_model.strict_decode(value)
        row = got[key]
        assert row["decoded"] == (want is not None), value
        if want:
            decoded += 1
            have = (row["trip_id"], row["region_id"], row["event_time"], row["fare"], row["duration"], row["distance"])
            assert have == want, value
    assert decoded > 0


def test_event_time_normalization(spark, landed):
    folder, messages = landed
    got = {(r["topic_partition"], r["msg_offset"]): r for r in topic_jobs.event_time_normalization(spark, folder).collect()}
    expected = {k: plain_model.time_text(v) for k, v in messages.items()}
    expected = {k: v for k, v in expected.items() if v is not None}
    assert got.keys() == expected.keys()
    for key, text in expected.items():
        row = got[key]
        when = plain_model.parse_time(text)
        assert row["time_text"] == text
        assert row["event_time"] == when, text
        if when is not None:
            epoch_ms = (when - plain_model.dt.datetime(1970, 1, 1)) // plain_model.dt.timedelta(milliseconds=1)
            assert row["event_millis"] == epoch_ms
        else:
            assert row["event_millis"] is None
