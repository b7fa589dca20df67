"""Auditing the sprinkler command topics.

Each message on ``iot_command/agri/sprinkler/zone_<n>`` is classified, in
order: not a JSON object -> 'malformed'; device_id missing or not the zone's
listed sprinkler -> 'misaddressed'; response 'provision' -> 'provision_ack';
request 'status_change_command' -> 'command' when sprinkler_state is exactly
'ON' or 'OFF', else 'invalid_state'; anything else -> 'unrecognized'.

A sprinkler starts 'OFF'; each valid command either changes its state
('applied') or repeats it ('no_op').
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainmill.functions.json import is_json_object, json_text, with_json
from rainmill.functions.text import command_topic, id_suffix
from rainmill.functions.time import format_device_time
from rainmill.operators.latest import resolve_last_write
from rainmill.operators.sequence import exact_percentile, last_value_before, previous_row

INITIAL_STATE = "OFF"


def classify_commands(commands: DataFrame, things: DataFrame) -> DataFrame:
    """Outcome of every command-topic message (see module docs).

    Adds zone, zone_sprinkler, device_id, outcome, requested_state, req_topic
    and req_resp_topic to seq and received_at.
    """
    sprinklers = (things.where(F.col("thing_type_name") == "Sprinkler")
                  .select(F.col("thing_name").alias("zone_sprinkler")).distinct())
    zone = id_suffix(F.col("topic"))
    staged = commands.select("seq", "received_at", "payload", zone.alias("zone"),
                             F.concat(F.lit("SP_"), zone).alias("_candidate"))
    staged = staged.join(sprinklers, staged["_candidate"] == sprinklers["zone_sprinkler"], "left")
    staged = with_json(staged, "payload", "_v")
    device = json_text(F.col("_v"), "device_id")
    state = json_text(F.col("_v"), "sprinkler_state")
    outcome = (F.when(~is_json_object(F.col("payload"), F.col("_v")), F.lit("malformed"))
               .when(device.isNull() | F.col("zone_sprinkler").isNull()
                     | (device != F.col("zone_sprinkler")), F.lit("misaddressed"))
               .when(F.coalesce(json_text(F.col("_v"), "response") == "provision", F.lit(False)),
                     F.lit("provision_ack"))
               .when(F.coalesce(json_text(F.col("_v"), "request") == "status_change_command",
                                F.lit(False)),
                     F.when(F.coalesce(state.isin("ON", "OFF"), F.lit(False)), F.lit("command"))
                     .otherwise(F.lit("invalid_state")))
               .otherwise(F.lit("unrecognized")))
    staged = staged.withColumn("outcome", outcome)
    is_cmd = F.col("outcome").isin("command", "invalid_state")
    is_ack = F.col("outcome") == "provision_ack"
    return staged.select(
        "seq", "received_at", "zone", "zone_sprinkler",
        F.when(is_json_object(F.col("payload"), F.col("_v")), device).alias("device_id"),
        "outcome",
        F.when(is_cmd, state).alias("requested_state"),
        F.when(is_ack, json_text(F.col("_v"), "req_topic")).alias("req_topic"),
        F.when(is_ack, json_text(F.col("_v"), "req_resp_topic")).alias("req_resp_topic"))


def apply_commands(classified: DataFrame) -> DataFrame:
    """Per sprinkler in seq order: each valid command applied or a no-op."""
    cmds = classified.where(F.col("outcome") == "command").select(
        "seq", F.col("zone_sprinkler").alias("device_id"), "requested_state")
    prev = previous_row(cmds, ["device_id"], ["seq"], ["requested_state"])
    before = F.coalesce(F.col("prev_requested_state"), F.lit(INITIAL_STATE))
    return prev.select(
        "seq", "device_id", "requested_state",
        F.when(F.col("requested_state") != before, "applied").otherwise("no_op").alias("effect"),
        before.alias("state_before"), F.col("requested_state").alias("state_after"))


def state_switches(states: DataFrame) -> DataFrame:
    """State rows 'ON' or 'OFF' that differ from the sprinkler's row before, 'OFF' at first."""
    resolved = resolve_last_write(states.select("device_id", "ts", "seq", "sprinkler_state"))
    kept = resolved.where(F.col("sprinkler_state").isin("ON", "OFF")).drop("seq")
    before = previous_row(kept, ["device_id"], ["ts"], ["sprinkler_state"])
    return before.where(F.col("sprinkler_state") != F.coalesce("prev_sprinkler_state", F.lit(INITIAL_STATE))) \
        .select("device_id", "ts", "sprinkler_state")


def delivery_latency(states: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per sprinkler its switches, how many had their command delivered, and the latency.

    A command belongs to the switch whose sprinkler, state and time (to the second) it
    carries, on that sprinkler's topic.  The first delivery counts, so repeats change
    nothing.  The 95th percentile is exact.
    """
    sent = with_json(deliveries, "payload", "_v").where(is_json_object("payload", F.col("_v")))
    device, request, state, at = (json_text(F.col("_v"), f) for f in (
        "device_id", "request", "sprinkler_state", "timestamp"))
    first = (sent.where((F.col("topic") == command_topic(device)) & (request == "status_change_command"))
             .groupBy(device.alias("device_id"), state.alias("sprinkler_state"), at.alias("second"))
             .agg(F.min("received_at").alias("received_at")))
    switches = state_switches(states).withColumn("second", format_device_time(F.col("ts")))
    latency = F.unix_micros("received_at") - F.unix_micros("ts")
    met = switches.join(first, ["device_id", "sprinkler_state", "second"], "left") \
        .select("device_id", latency.alias("latency"))
    totals = met.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("switches"), F.count("latency").alias("delivered"),
        (F.avg("latency") / 1e6).alias("mean_latency"), (F.max("latency") / 1e6).alias("max_latency"))
    p95 = exact_percentile(met, ["device_id"], "latency", 95, "p95")
    return totals.join(p95, "device_id", "left").select(
        "device_id", "switches", "delivered", "mean_latency", (F.col("p95") / 1e6).alias("p95_latency"),
        "max_latency")


def audit(classified: DataFrame) -> DataFrame:
    """Every message with its outcome, effect and the sprinkler's state after it.

    Only messages addressed to a zone sprinkler carry state; the rest pass
    straight through with null effect and state.
    """
    addressed = ~F.col("outcome").isin("malformed", "misaddressed")
    cmd = F.col("outcome") == "command"
    rows = classified.where(addressed).select(
        "seq", "received_at", "zone", "outcome",
        F.col("zone_sprinkler").alias("device_id"),
        F.when(cmd, F.col("requested_state")).alias("_set"))
    carried = last_value_before(rows, ["device_id"], ["seq"], "_set", "_before")
    before = F.coalesce(F.col("_before"), F.lit(INITIAL_STATE))
    stateful = carried.select(
        "seq", "received_at", "zone", "outcome",
        F.when(cmd, F.when(F.col("_set") != before, "applied").otherwise("no_op")).alias("effect"),
        F.when(cmd, F.col("_set")).otherwise(before).alias("state_after"),
        "device_id")
    others = classified.where(~addressed).select(
        "seq", "received_at", "zone", "outcome", F.lit(None).cast("string").alias("effect"),
        F.lit(None).cast("string").alias("state_after"),
        F.lit(None).cast("string").alias("device_id"))
    return stateful.unionByName(others)


def final_states(audited: DataFrame) -> DataFrame:
    """Each addressed sprinkler's reconstructed state after its last message."""
    rows = audited.where(F.col("device_id").isNotNull())
    return rows.groupBy("device_id").agg(
        F.max(F.struct("seq", "state_after")).getField("state_after").alias("state"),
        F.max("seq").alias("last_seq"))


def latest_acks(classified: DataFrame) -> DataFrame:
    """Each sprinkler's newest provisioning acknowledgement and its ack count."""
    acks = classified.where(F.col("outcome") == "provision_ack")
    best = F.max(F.struct("seq", "received_at", "req_topic", "req_resp_topic"))
    return (acks.groupBy(F.col("zone_sprinkler").alias("device_id"))
            .agg(best.alias("_b"), F.count(F.lit(1)).alias("acks"))
            .select("device_id", "_b.seq", "_b.received_at", "_b.req_topic", "_b.req_resp_topic",
                    "acks"))
