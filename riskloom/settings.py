"""Size thresholds for partitioning work, read from the session config. They affect performance, never results."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """An integer Spark config entry with a default value."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)

# Maximum measured size of a table to broadcast.
BROADCAST_BYTES = Setting("spark.riskloom.broadcastBytes", 32 << 20)
# Rows per task for a single join key, in lookup joins and fan-out joins respectively.
SHARD_ROWS = Setting("spark.riskloom.shardRows", 200_000)
FAN_OUT_SHARD_ROWS = Setting("spark.riskloom.fanOutShardRows", 500)
# Minimum rows per slice in a distributed sort.
SLICE_ROWS = Setting("spark.riskloom.sliceRows", 16_384)
# A status history with more intervals than this is split into periods.
PERIOD_INTERVALS = Setting("spark.riskloom.periodIntervals", 64)
# An entity with more probes than this is a hot key, whose link counts are updated incrementally at each change.
HOT_KEY_PROBES = Setting("spark.riskloom.busyProbes", 256)
# Donor rows per cell in a nearest-neighbour search.
CELL_ROWS = Setting("spark.riskloom.cellRows", 1024)
# Knots (distinct values) along each side of a tile of a smoother's pairwise weight matrix.
TILE_KNOTS = Setting("spark.riskloom.tileKnots", 2048)
# Maximum leaves per sub-forest. MLlib holds each sub-forest in a single JVM during training and prediction.
FOREST_PART_LEAVES = Setting("spark.riskloom.forestPartLeaves", 100_000)
