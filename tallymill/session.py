"""SparkSession builder with default configuration tuned for these jobs.

The jobs also run in an externally built session: none depends on its time zone or on ANSI mode.
"""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs with many stages exceed the default of 100 entries, causing repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM's case mappings have no startup cost, while ICU takes seconds to build its tables.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording the Python call site of every column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. `master` defaults to the one passed to spark-submit."""
    conf = SparkConf().setAppName("tallymill")
    conf.setAll(list({**DEFAULT_SPARK_CONFIG, **(config_overrides or {})}.items()))
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
