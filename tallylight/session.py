"""The recommended Spark session, and the settings that the library reads from any session."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

_STATE_STORE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

# These settings do not affect results. They enable skew join handling and keep query planning fast. They also keep
# streaming state on disk rather than on the heap, and checkpoint only the state changed by each micro-batch.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


@dataclass(frozen=True)
class Setting:
    """An integer session setting. Settings affect how work is distributed, never the results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Keys with more rows than this are split into slices before an ordered window is applied.
HOT_KEY_ROWS = Setting("spark.tallylight.hotKeyRows", 250_000)
# Groups with more members than this are treated as hubs and excluded from pair generation.
HUB_MEMBERS = Setting("spark.tallylight.hubMembers", 1_000)
# Maximum measured row count for broadcasting a DataFrame with bounded row width.
BROADCAST_ROWS = Setting("spark.tallylight.broadcastRows", 200_000)
# Target rows per task when aggregating after a fan-out step.
TASK_ROWS = Setting("spark.tallylight.taskRows", 1_000_000)
# Maximum size in bytes of a broadcast Bloom filter. It works best with at least two bytes per key.
SIEVE_BYTES = Setting("spark.tallylight.sieveBytes", 256 << 20)
# Minimum bucket count and maximum bucket size for stored tables. The count doubles whenever the size would be exceeded.
STATE_BUCKETS = Setting("spark.tallylight.stateBuckets", 16)
BUCKET_BYTES = Setting("spark.tallylight.bucketBytes", 32 << 20)
# Partition interval in seconds for time-partitioned tables.
STATE_SECONDS = Setting("spark.tallylight.stateSeconds", 3_600)


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. `master` defaults to the spark-submit setting."""
    builder = SparkSession.builder.appName("tallylight").config(
        map={**RECOMMENDED_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
