"""Read-only data quality checks on the site's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylight.operators import chat, counters, integrity
from tallylight.sources.site import read_site


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in required columns and in tag lists."""
    return integrity.check_not_null(read_site(spark, data_dir))


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that violate enum or length constraints."""
    return integrity.check_domains(read_site(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys and case-insensitive duplicates of names, emails and tags."""
    return integrity.check_unique(read_site(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys that reference missing rows."""
    return integrity.check_foreign_keys(read_site(spark, data_dir))


def check_live_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistencies the schema allows: stale references, multiple live streams per user, invalid intervals."""
    return integrity.check_live_state(read_site(spark, data_dir))


def reconcile_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every stored viewer and follower counter with its recomputed value."""
    return counters.reconcile_counters(read_site(spark, data_dir))


def audit_stored_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored messages that the chat rules would have rejected when they were sent."""
    return chat.audit_stored_messages(read_site(spark, data_dir))
