"""Storage helpers for intermediate and final results.

Intermediate results are written to the shared folder set by ``spark.checkpoint.dir``, so they survive
executor loss. Paths may point to any file system or object store that Spark can write to.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if
from pyspark.sql.types import StructType

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def require_exists(spark: SparkSession, path: str, what: str) -> None:
    """Raise a descriptive ``FileNotFoundError`` if an input path is missing."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{what} not found: {path}")


def require_not_exists(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` exists, to avoid overwriting previous output."""
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def require_replaceable(
    spark: SparkSession, folder: str, own_names: str, what: str
) -> None:
    """Raise unless ``folder`` contains only previous output: Spark markers or names matching ``own_names``."""
    for name in list_names(spark, folder):
        if not re.fullmatch(
            rf"\.?(?:{own_names}|_SUCCESS|_temporary|spark-staging-.*)(?:\.crc)?", name
        ):
            raise FileExistsError(f"{folder} holds {name}, which is no part of {what}")


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with its scheme and host so that it resolves identically on every executor."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_arrow_path(qualified_path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for use in Python tasks, which cannot access the Hadoop API."""
    scheme, host, path = re.fullmatch(
        r"(?s)([^:/]+):(?://([^/]*))?(.*)", qualified_path
    ).groups("")
    fs, root = FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}://{host}/")
    return fs, root.rstrip("/") + path


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file; fails if it exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def move(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"cannot move {path} to {new_path}")


def literal_path(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate results. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="tomelens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared folder."""
    folder = f"{get_shared_folder(spark)}/tomelens-{purpose}-{uuid.uuid4().hex}"
    scratch_folders = _scoped_folders.get()
    if scratch_folders is not None:
        scratch_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch folders created inside the block."""
    scratch_folders: list[str] = []
    token = _scoped_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in scratch_folders:
            fs, hadoop_path = _resolve_hadoop_path(spark, folder)
            fs.delete(hadoop_path, True)


def read_parquet(
    spark: SparkSession, schema: StructType | str, *paths: str
) -> DataFrame:
    """Read Parquet with an explicit schema, which skips inference from the footers and supports empty tables."""
    return spark.read.schema(schema).parquet(*map(literal_path, paths))


def save_new(
    rows: DataFrame, path: str, partition_by: str | None = None, **options: str
) -> DataFrame:
    """Write ``rows`` as Parquet to a path that must not exist yet, and return the written table."""
    require_not_exists(rows.sparkSession, path)
    rows.write.options(**options).parquet(path, partitionBy=partition_by)
    return read_parquet(rows.sparkSession, rows.schema, path)


def evaluate(rows: DataFrame) -> None:
    """Force evaluation of ``rows`` for its side effects, such as populating a cache or writing files."""
    rows.write.format("noop").mode("append").save()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate its lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(
    rows: DataFrame, spark: SparkSession | None = None, partition_by: str | None = None
) -> DataFrame:
    """Materialize ``rows`` as a scratch Parquet table and read it back, using ``spark`` if given.

    Unlike a checkpoint, the staged table supports column pruning and gives the planner accurate size
    statistics, so it is broadcast exactly when it is small. Filters on ``partition_by`` prune partitions.
    """
    spark = spark or rows.sparkSession
    folder = new_scratch_path(spark, "stage")
    rows.write.parquet(folder, partitionBy=partition_by)
    return read_parquet(spark, rows.schema, folder)


def save_and_observe(
    rows: DataFrame, save: Callable[[DataFrame], Any], metric: Column
) -> tuple[Any, Any]:
    """Call ``save`` on ``rows`` and return its result with the aggregate ``metric``, computed in the same pass."""
    observation = Observation()
    save_result = save(rows.observe(observation, metric.alias("value")))
    return save_result, observation.get["value"]


def stage_and_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Stage ``rows`` and count them, counting only those that match ``condition`` if given."""
    return save_and_observe(
        rows, stage, count("*") if condition is None else count_if(condition)
    )


@dataclass(frozen=True)
class Output:
    """A job's output folder, with one subfolder per result. Saving fails if the result already exists."""

    folder: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Output":
        return cls(new_scratch_path(spark, "output"))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def save(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        **options: str,
    ) -> DataFrame:
        """Write ``rows`` as Parquet and return the written table."""
        return save_new(rows, self.path(name), partition_by, **options)
