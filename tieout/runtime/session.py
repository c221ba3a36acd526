"""Build Spark sessions with the recommended configuration. These settings never affect results."""

import sys
from collections.abc import Mapping

from pyspark import SparkConf, cloudpickle
from pyspark.sql import SparkSession

RECOMMENDED_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "tieout", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resource sizes come from ``spark-submit`` or ``settings``."""
    conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll(list({**RECOMMENDED_CONFIG, **(settings or {})}.items()))
    )
    return SparkSession.builder.config(conf=conf).getOrCreate()


def build_local_session(
    app_name: str,
    master: str,
    driver_memory: str,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a local session with a throughput-tuned JVM and a larger code cache for generated code."""
    jvm_options = "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
    local_settings = {
        "spark.master": master,
        "spark.driver.memory": driver_memory,
        "spark.driver.extraJavaOptions": f"{jvm_options} -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
    }
    return build_session(app_name, {**local_settings, **(settings or {})})


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module or package by value so it doesn't have to be installed on the executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
