"""Message decoding, parsing, quarantine and delivery lag."""

import datetime as dt

from aeroflux.operators.messages import (
    dedup_redelivered,
    delivery_latency_by_topic,
    late_message_report,
    message_rejects,
    parse_event_messages,
    union_event_streams,
)
from aeroflux.operators.stats import key_by_airport

T = dt.datetime
SCHEMA = "MESSAGE_ID long, TOPIC string, VALUE binary, PUBLISH_TIME timestamp, EVENT_TIME_STAMP string"


def body(**fields):
    import json

    return bytearray(json.dumps(fields).encode())


def messages(spark):
    # made-up broker messages, including deliberately corrupted ones
    t = T(2015, 1, 1, 10, 3)
    rows = [
        (1, "departed", body(EVENT_TYPE="departed", EVENT_TIME="2015-01-01T10:00:00", ORIGIN="AAA",
                             DEST="BBB", DEP_DELAY="-5.00"), t, None),
        (1, "departed", body(EVENT_TYPE="departed", EVENT_TIME="2015-01-01T10:00:00", ORIGIN="AAA",
                             DEST="BBB", DEP_DELAY="-5.00"), t, None),
        (2, "arrived", body(EVENT_TYPE="arrived", EVENT_TIME="2015-01-01T09:00:00", ORIGIN="AAA",
                            DEST="BBB", DEP_DELAY=-5.0, ARR_DELAY=""), t, None),
        (3, "arrived", body(EVENT_TYPE="arrived", EVENT_TIME="2015-01-01T10:01:00", ORIGIN="AAA",
                            DEST="ccc ", ARR_DELAY="abc"), t, None),
        (4, "wheelsoff", body(EVENT_TYPE="wheelsoff", EVENT_TIME="2015-01-01T10:01:00", ORIGIN="AAA",
                              DEST="BBB"), t, None),
        (5, "arrived", bytearray(b'\xff\xfe{"EVENT_TYPE": "arrived"}'), t, None),
        (6, "arrived", bytearray(b'{"EVENT_TYPE": "arrived", "EVENT_TI'), t, None),
        (7, "arrived", body(EVENT_TYPE="", EVENT_TIME="2015-01-01T10:01:00"), t, None),
        (8, "arrived", body(EVENT_TYPE="arrived", EVENT_TIME="2015-01-01 10:01:00"), t, None),
        (9, "arrived", bytearray(b'[1, 2]'), t, None),
        (10, "arrived", body(EVENT_TYPE="arrived"), t, None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_parse_and_rejects(spark):
    df = messages(spark)
    parsed = {r.MESSAGE_ID: r for r in parse_event_messages(df).collect()}
    assert sorted(parsed) == [1, 2, 3, 4]
    assert parsed[1].DEP_DELAY == -5.0 and parsed[1].ARR_DELAY is None
    assert parsed[2].DEP_DELAY == -5.0 and parsed[2].ARR_DELAY is None
    assert parsed[3].ARR_DELAY is None and parsed[3].DEST == "ccc "
    assert parsed[1].EVENT_TIME == T(2015, 1, 1, 10, 0)
    assert parse_event_messages(df).count() == 5
    reasons = {r.MESSAGE_ID: r.REASON for r in message_rejects(df).collect()}
    assert reasons == {5: "encoding", 6: "json", 7: "fields", 8: "fields", 9: "json", 10: "fields"}


def test_keys_union_and_lag(spark):
    df = messages(spark)
    parsed = parse_event_messages(df)
    keys = {r.MESSAGE_ID: r.AIRPORT for r in key_by_airport(parsed).collect()}
    assert keys == {1: "AAA", 2: "BBB", 3: "ccc ", 4: "BBB"}
    merged = union_event_streams(parsed)
    assert sorted(r.MESSAGE_ID for r in merged.collect()) == [1, 1, 2, 3]
    unique = parse_event_messages(dedup_redelivered(df))
    late = {r.MESSAGE_ID: r.LAG_SECONDS for r in late_message_report(unique).collect()}
    assert late == {2: 3780.0}
    lat = {r.TOPIC: r for r in delivery_latency_by_topic(unique).collect()}
    assert lat["arrived"].N_MESSAGES == 2 and lat["arrived"].N_LATE == 1
    assert lat["arrived"].MIN_LAG == 120.0 and lat["arrived"].MAX_LAG == 3780.0


def _expected_parse(value: bytes):
    """The checks of the message contract, written out in plain Python."""
    import json
    import re

    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "encoding", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "json", None
    if not isinstance(obj, dict):
        return "json", None
    etype, etime = obj.get("EVENT_TYPE"), obj.get("EVENT_TIME")
    if not isinstance(etype, str) or etype == "" or not isinstance(etime, str) \
            or not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}", etime):
        return "fields", None

    def delay(v):
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return float(v)
        if isinstance(v, str) and re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)\s*", v):
            return float(v)
        return None

    return None, (etype, dt.datetime.strptime(etime, "%Y-%m-%dT%H:%M:%S"), obj.get("ORIGIN"),
                  obj.get("DEST"), delay(obj.get("DEP_DELAY")), delay(obj.get("ARR_DELAY")))


def test_parse_matches_plain_python_on_tables(spark, data_root):
    import os

    from aeroflux.plans import inputs

    folder = os.path.join(data_root, "odd")
    df = inputs.messages(spark, folder)
    parsed = sorted((r.MESSAGE_ID, r.EVENT_TYPE, r.EVENT_TIME, r.ORIGIN, r.DEST, r.DEP_DELAY,
                     r.ARR_DELAY) for r in parse_event_messages(df).collect())
    rejected = sorted((r.MESSAGE_ID, r.REASON) for r in message_rejects(df).collect())
    want_parsed, want_rejected = [], []
    for r in df.collect():
        reason, fields = _expected_parse(bytes(r.VALUE))
        if reason:
            want_rejected.append((r.MESSAGE_ID, reason))
        else:
            want_parsed.append((r.MESSAGE_ID, *fields))
    assert rejected == sorted(want_rejected)
    assert parsed == sorted(want_parsed, key=lambda t: tuple((v is None, v) for v in t)) or \
        sorted(parsed, key=repr) == sorted(want_parsed, key=repr)


def test_late_window_report_matches_plain_python(spark, data_root):
    import os
    from collections import defaultdict

    from aeroflux.plans import event_jobs, inputs

    folder = os.path.join(data_root, "sf0.01")
    msgs = parse_event_messages(dedup_redelivered(inputs.messages(spark, folder))).collect()
    want = defaultdict(lambda: [0, 0])
    for m in msgs:
        if m.TOPIC not in ("arrived", "departed"):
            continue
        airport = m.ORIGIN if m.EVENT_TYPE == "departed" else m.DEST
        late = (m.PUBLISH_TIME - m.EVENT_TIME).total_seconds() > 300
        epoch = int((m.EVENT_TIME - T(1970, 1, 1)).total_seconds())
        first = epoch - epoch % 300
        for k in range(12):
            start = first - 300 * k
            w = want[(airport, T(1970, 1, 1) + dt.timedelta(seconds=start))]
            w[0] += 1
            w[1] += int(late)
    want = {k: tuple(v) for k, v in want.items() if v[1] > 0}
    got = {(r.AIRPORT, r.WINDOW_START): (r.N_MESSAGES, r.N_LATE)
           for r in event_jobs.late_window_report(spark, folder).collect()}
    assert got == want and got
