import json

from tripscope.operators import dead_letters


def test_envelope_and_preview(spark):
    # Rejected bodies made up for the test.
    rows = [(0, None), (1, 'bad "json" \\ ünïcode ✓'), (2, "x" * 300)]
    df = spark.createDataFrame(rows, "msg_offset bigint, raw string")
    env = dead_letters.dead_letter_envelope(df, at="2026-03-10 00:00:00")
    out = {r["msg_offset"]: r for r in dead_letters.dead_letter_preview(env).collect()}
    for offset, raw in rows:
        row = out[offset]
        parsed = json.loads(row["envelope"])
        assert list(parsed) == ["originalMessage", "errorType", "timestamp", "processingComponent", "errorReason"]
        assert parsed["originalMessage"] == raw
        assert parsed["errorType"] == "JSON_PARSING_ERROR"
        assert parsed["timestamp"] == "2026-03-10T00:00"
        assert parsed["processingComponent"] == "TripMetricsJob"
        assert parsed["errorReason"] == "Failed to parse JSON to TripEvent"
        assert row["preview"] == "DLQ: " + row["envelope"][:100] + "..."
    assert "ünïcode ✓" in out[1]["envelope"]
    assert len(out[2]["preview"]) == len("DLQ: ") + 100 + 3


def test_processing_time_text(spark):
    df = spark.createDataFrame([(0, "x")], "msg_offset bigint, raw string")
    cases = {
        "2026-03-10 12:34:56": "2026-03-10T12:34:56",
        "2026-03-10 12:34:56.5": "2026-03-10T12:34:56.500",
        "2026-03-10 12:34:56.123456": "2026-03-10T12:34:56.123456",
        "2026-03-10 12:34:00": "2026-03-10T12:34",
    }
    for at, text in cases.items():
        row = dead_letters.dead_letter_envelope(df, at=at).first()
        assert row["timestamp"] == text
