"""Working folders on shared storage that all executors can access and that survives their loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ordersieve.session import is_local
from ordersieve.sources.files import Location, TempPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a local session may do without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ordersieve-"))
        path = sc.getCheckpointDir()
    return Location(spark, path)


def create_workspace(spark: SparkSession, purpose: str) -> str:
    """Return the path of a new working folder under the shared folder."""
    return TempPath(get_shared_folder(spark), purpose).location.path


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write `df` to shared storage and read it back.

    This truncates the lineage and lets several consumers reuse an expensive result. Unlike a
    cache, the copy survives executor loss, and each consumer reads only the columns it needs.
    """
    spark = df.sparkSession
    path = path or create_workspace(spark, "intermediate")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def stored(df: DataFrame, parent: Location | None = None) -> Iterator[DataFrame]:
    """Materialize `df` temporarily, under `parent` if given, and delete the copy on exit."""
    with TempPath(
        parent or get_shared_folder(df.sparkSession), "intermediate"
    ) as temp_dir:
        yield materialize(df, temp_dir.path)
