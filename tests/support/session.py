"""Spark session factories and query plan helpers for tests."""

from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
)


def create_local_session(scratch_dir: Path) -> SparkSession:
    """Create a session that rejects implicit cross joins and uses a DST time zone, which must not affect results."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-XX:+IgnoreUnrecognizedVMOptions {JVM_OPTIONS}",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.checkpoint.dir": str(scratch_dir / "shared"),
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.master("local[*]")
        .appName("cratebook tests")
        .config(map=settings)
        .getOrCreate()
    )


def create_shuffle_session(spark: SparkSession) -> SparkSession:
    """Create a session that plans small tables like large ones: no auto-broadcast joins or partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    return session


def create_non_adaptive_session(spark: SparkSession) -> SparkSession:
    """Like :func:`create_shuffle_session`, but with AQE disabled so that :func:`find_plan_nodes` sees every node."""
    session = create_shuffle_session(spark)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def find_plan_nodes(df: DataFrame, node_name: str) -> Iterator:
    """Yield the nodes named ``node_name`` in the physical plan of ``df``."""
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == node_name:
            yield node
        children = node.children()
        stack += [children.apply(index) for index in range(children.size())]


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
