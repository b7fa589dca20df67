"""Command-log audit jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainmill.operators import commands as K
from rainmill.plans._common import output_dir, tables


def _classified(spark: SparkSession, base_dir: str) -> DataFrame:
    commands, things = tables(spark, base_dir, "command_log", "things")
    return K.classify_commands(commands, things)


def classify_commands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome of every message on the sprinkler command topics."""
    return _classified(spark, base_dir).select(
        "seq", "zone", "device_id", "outcome", "requested_state", "req_topic", "req_resp_topic")


def command_delivery_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long controller commands take per sprinkler until they arrive on the command
    topic, and how many never do."""
    return K.delivery_latency(*tables(spark, base_dir, "sprinkler_states", "command_deliveries"))


def apply_commands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid command applied or a no-op, with the state before and after."""
    return K.apply_commands(_classified(spark, base_dir))


def command_audit(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Audit the whole command log; writes the audit and each sprinkler's final state."""
    out = output_dir(spark, out_dir, "command_audit")
    K.audit(_classified(spark, base_dir)).write.parquet(f"{out}/audit")
    stored = spark.read.parquet(f"{out}/audit")
    K.final_states(stored).write.parquet(f"{out}/final_state")
    return stored.select("seq", "received_at", "zone", "outcome", "effect", "state_after")


def provision_acks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sprinkler's latest provisioning acknowledgement and how many it got."""
    return K.latest_acks(_classified(spark, base_dir))
