"""Interval building and command replay against small sequential models.

All logs here are random, made up for the test.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from rainmill.operators.commands import apply_commands, classify_commands
from rainmill.operators.usage import on_intervals
from rainmill.schemas import TABLES

T0 = datetime(2026, 9, 1)
STATES = st.sampled_from(["ON", "OFF", "on", "off", None])
STATE_LOG = st.lists(
    st.tuples(st.sampled_from(["SP_1", "SP_2"]),
              st.integers(min_value=0, max_value=400),    # minutes after T0 (repeats collide)
              STATES),
    max_size=40)


def interval_model(rows):
    """Per device in time order: last write per second wins; a non-'OFF' row
    opens when nothing is open, the next 'OFF' closes."""
    latest = {}
    for seq, (dev, minute, state) in enumerate(rows):
        latest[(dev, minute)] = (seq, state)
    out = []
    for dev in sorted({d for d, _ in latest}):
        open_at = None
        for minute in sorted(m for d, m in latest if d == dev):
            state = latest[(dev, minute)][1]
            on = state != "OFF"
            if on and open_at is None:
                open_at = (minute, state)
            elif not on and open_at is not None:
                out.append((dev, open_at[0], open_at[1], minute, (minute - open_at[0]) * 60.0))
                open_at = None
        if open_at is not None:
            out.append((dev, open_at[0], open_at[1], None, None))
    return sorted(out, key=str)


@settings(max_examples=20, deadline=None)
@given(rows=STATE_LOG)
def test_intervals_match_model(spark, rows):
    data = [(seq, dev, "SP", T0 + timedelta(minutes=m), 1.0, 2.0, s)
            for seq, (dev, m, s) in enumerate(rows)]
    df = spark.createDataFrame(data, TABLES["sprinkler_states"])
    got = [(r.device_id, int((r.start_time - T0).total_seconds() // 60), r.prev_state,
            None if r.end_time is None else int((r.end_time - T0).total_seconds() // 60),
            r.sp_on_duration) for r in on_intervals(df).collect()]
    assert sorted(got, key=str) == interval_model(rows)


COMMANDS = st.lists(
    st.tuples(st.sampled_from(["ON", "OFF", "off", " ON", "STANDBY"]),
              st.sampled_from(["SP_1", "SP_2", None])),
    max_size=30)


def command_model(cmds):
    state, out = "OFF", {}
    for seq, (requested, device) in enumerate(cmds):
        if device != "SP_1" or requested not in ("ON", "OFF"):
            continue
        effect = "applied" if requested != state else "no_op"
        out[seq] = (effect, state, requested)
        state = requested
    return out


@settings(max_examples=20, deadline=None)
@given(cmds=COMMANDS)
def test_command_replay_matches_model(spark, cmds):
    import json
    rows = []
    for seq, (requested, device) in enumerate(cmds):
        payload = {"sprinkler_state": requested, "request": "status_change_command"}
        if device is not None:
            payload["device_id"] = device
        rows.append((seq, T0, "iot_command/agri/sprinkler/zone_1", json.dumps(payload)))
    commands = spark.createDataFrame(rows, TABLES["command_log"])
    things = spark.createDataFrame([("SP_1", "Sprinkler", T0)], TABLES["things"])
    got = {r.seq: (r.effect, r.state_before, r.state_after)
           for r in apply_commands(classify_commands(commands, things)).collect()}
    assert got == command_model(cmds)
