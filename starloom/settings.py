"""Size thresholds for selecting execution strategies. Each can be overridden through the Spark configuration."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Maximum measured size of a table to broadcast.
BROADCAST_BYTES = Setting("spark.starloom.broadcastBytes", 64 * 2**20)

# Row count at which a join key is treated as skewed and salted.
HOT_KEY_ROWS = Setting("spark.starloom.hotKeyRows", 200_000)

# Size limit for the vectors in one catalog block, and for those in each batch of queries that searches it.
SEARCH_BLOCK_BYTES = Setting("spark.starloom.searchBlockBytes", 32 * 2**20)

# Size limit for the parameters and examples in a bundle (the training shards that share a task).
BUNDLE_BYTES = Setting("spark.starloom.bundleBytes", 192 * 2**20)

# Bundles read parameters directly from storage when there are at most READER_BUNDLES bundles and the shuffled
# copies would take at least READER_BYTES. Below that size, shuffling is faster.
READER_BUNDLES = Setting("spark.starloom.readingBundles", 16)
READER_BYTES = Setting("spark.starloom.readingBytes", 64 * 2**20)

# Above this many bundles of training shards, parameters are distributed and aggregated in two levels.
SHARDS_PER_BUCKET = Setting("spark.starloom.laneShards", 256)

# Shuffle size per cluster core above which a step runs in multiple waves.
WAVE_BYTES = Setting("spark.starloom.waveBytes", 2**30)

# Lines per chunk of a raw file, and the on-disk size at which a file is split into chunks on read.
CHUNK_LINES = Setting("spark.starloom.pieceLines", 100_000)
LARGE_FILE_BYTES = Setting("spark.starloom.largeFileBytes", 64 * 2**20)

# Size limit for the input files in one streaming micro-batch.
BATCH_BYTES = Setting("spark.starloom.batchBytes", 64 * 2**30)

SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)

_TASKS_PER_CORE = 8
_MAX_WAVES = 8


def get_num_tasks(spark: SparkSession, n_jobs: int) -> int:
    """Return the task count: one per bounded-size job, capped once there are enough tasks to saturate the cluster."""
    max_tasks = max(
        SHUFFLE_PARTITIONS.of(spark),
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    return max(min(n_jobs, max_tasks), 1)


def get_num_waves(spark: SparkSession, shuffle_bytes: int) -> int:
    """Return the wave count for a step's shuffle size, capped because every wave rereads the input."""
    bytes_per_wave = WAVE_BYTES.of(spark) * spark.sparkContext.defaultParallelism
    return max(min(-(-shuffle_bytes // bytes_per_wave), _MAX_WAVES), 1)
