"""Create and configure the Spark session used by the jobs."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let Spark delete its checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A run generates several hundred classes; the default cache size causes repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Shuffled counts and scores are small but costly per row, so keep them spread across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Recording the call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BYTE_UNITS = {"k": 2**10, "m": 2**20, "g": 2**30}

# Reference count and original value of each active override, keyed by (session, setting name).
_OVERRIDE_REF_COUNTS = Counter()
_ORIGINAL_SETTINGS = {}
_SETTINGS_LOCK = Lock()


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's default config; any other session also works.

    Memory, shuffle partitions and ``spark.checkpoint.dir`` are left to the cluster configuration.
    """
    builder = SparkSession.builder.appName("fleetodds").config(
        map={**_CONFIG, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> AbstractContextManager:
    """Temporarily apply defaults for settings that aren't already set on the session.

    If contexts overlap, e.g. across threads, a setting stays in effect until the last one exits.
    """
    return _override_settings(spark, defaults, keeps=lambda value: True)


def limit_arrow_batch_bytes(
    spark: SparkSession, max_bytes: int
) -> AbstractContextManager:
    """Temporarily limit the size of Arrow batches sent to Python to ``max_bytes``.

    An existing lower limit is preserved. A higher one is restored when the last context exits.
    """
    settings = {_BATCH_BYTES_KEY: str(max_bytes)}
    return _override_settings(
        spark, settings, keeps=lambda value: _parse_byte_size(value) <= max_bytes
    )


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str], keeps: Callable[[str], bool]
) -> Iterator[None]:
    """Temporarily override each setting unless ``keeps`` returns true for its current value."""
    with _SETTINGS_LOCK:
        current_settings = spark.conf.getAll
        for name, value in settings.items():
            if name not in current_settings or not keeps(current_settings[name]):
                spark.conf.set(name, value)
                _ORIGINAL_SETTINGS.setdefault((spark, name), current_settings.get(name))
        overridden_names = [
            name for name in settings if (spark, name) in _ORIGINAL_SETTINGS
        ]
        _OVERRIDE_REF_COUNTS.update((spark, name) for name in overridden_names)
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            for name in overridden_names:
                _OVERRIDE_REF_COUNTS[spark, name] -= 1
                if not _OVERRIDE_REF_COUNTS[spark, name]:
                    del _OVERRIDE_REF_COUNTS[spark, name]
                    if (
                        original_value := _ORIGINAL_SETTINGS.pop((spark, name))
                    ) is None:
                        spark.conf.unset(name)
                    else:
                        spark.conf.set(name, original_value)


def _parse_byte_size(size: str) -> int:
    """Parse a Spark size string, such as '65536', '64k' or '64MB', into bytes."""
    size = size.strip().lower().removesuffix("b")
    return (
        int(size[:-1]) * _BYTE_UNITS[size[-1]] if size[-1] in _BYTE_UNITS else int(size)
    )
