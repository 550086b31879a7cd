import pytest

from tripscope.operators import contract

# All message bodies here are made up for the test.
GOOD = (
    '{"trip_id": "trip_0a1b2c3d-4e5f-6071-8293-a4b5c6d7e8f9", "region_id": 42, '
    '"event_time": "2026-03-04T17:45:12Z", "fare": 18.75, "duration": 940, "distance": 7.3'
)

CASES = [
    (GOOD + "}", ""),
    (GOOD + ', "payment_method": "cash", "vehicle_type": "shared", "driver_id": "driver_7", '
     '"dropoff_location": {"lon": 13.4, "lat": 52.5}}', ""),
    (GOOD + "} and more", "_json"),
    (GOOD + "}]", "_json"),
    (GOOD + "}}", "_json"),
    (GOOD + '}, {"a": 1}', "_json"),
    ("[" + GOOD + "}]", "_json"),
    ("{'trip_id': 1}", "_json"),
    (GOOD + ', "seats": 4}', "_extra"),
    (GOOD.replace("18.75", "18.7500000000001") + "}", "fare"),
    (GOOD.replace("18.75", '"18.75"') + "}", "fare"),
    (GOOD.replace('"fare": 18.75, ', "") + "}", "fare"),
    (GOOD.replace("7.3", "7.35") + "}", "distance"),
    (GOOD.replace("42", "101") + "}", "region_id"),
    (GOOD.replace("940", "59") + "}", "duration"),
    (GOOD.replace("0a1b2c3d", "0A1B2C3D") + "}", "trip_id"),
    (GOOD.replace("12Z", "12") + "}", "event_time"),
    (GOOD + ', "pickup_location": {"lat": -90.5, "lon": 2}}', "pickup_location"),
    (GOOD + ', "vehicle_type": "bus", "payment_method": "Cash"}', "payment_method,vehicle_type"),
    ("{}", "distance,duration,event_time,fare,region_id,trip_id"),
]


@pytest.fixture(scope="module")
def validated(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(CASES)], "msg_offset bigint, msg_value string")
    return contract.validate_contract(df)


def test_violations(validated):
    got = {r["msg_offset"]: r for r in validated.collect()}
    for i, (_, expected) in enumerate(CASES):
        assert got[i]["violations"] == expected, CASES[i][0]
        assert got[i]["valid"] == (expected == "")


def test_report_counts_and_shares(validated):
    report = {r["violation"]: r for r in contract.violation_report(validated).collect()}
    assert report[None]["messages"] == 2
    assert report["fare"]["messages"] == 4
    assert report["fare"]["share"] == pytest.approx(4 / len(CASES))


def test_report_keeps_valid_row_when_none_are_valid(spark):
    df = spark.createDataFrame([(0, "x")], "msg_offset bigint, msg_value string")
    report = {r["violation"]: r["messages"] for r in contract.violation_report(contract.validate_contract(df)).collect()}
    assert report == {None: 0, "_json": 1}
