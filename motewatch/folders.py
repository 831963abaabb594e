"""Folders on any Hadoop-compatible file system, and shared storage for intermediate data."""

import tempfile
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from motewatch.session import overridden

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Spark readers ignore files and folders whose names start with an underscore.
_STAGING_PREFIX = "_draft-"


@dataclass(frozen=True)
class Folder:
    """A folder accessible to all executors. Supports writes and renames, but cannot be cleared."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> "Folder":
        return Folder(self.spark, self._hadoop_path.getParent().toString() or ".")

    def absolute(self) -> "Folder":
        return Folder(
            self.spark, self._file_system.makeQualified(self._hadoop_path).toString()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        if not self.exists():
            return 0
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def modified_ms(self) -> int:
        """Return the modification time in epoch milliseconds, using the file system's clock."""
        return self._file_system.getFileStatus(self._hadoop_path).getModificationTime()

    def make(self) -> "Folder":
        """Create the folder and its parents if they do not exist."""
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def children(self, prefix: str = "") -> list["Folder"]:
        """List entries starting with ``prefix``, sorted by name and excluding staging folders."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        names = sorted(entry.getPath().getName() for entry in entries)
        committed = [name for name in names if not name.startswith(_STAGING_PREFIX)]
        return [self / name for name in committed if name.startswith(prefix)]

    def move_to(self, target: "Folder") -> None:
        """Rename the folder. Raise ``FileExistsError`` rather than overwrite an existing target."""
        if target.exists():
            raise FileExistsError(target.path)
        target.parent.make()
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def create_once(self, write_fn: Callable[["Folder"], None]) -> None:
        """Create this folder if absent by calling ``write_fn`` on a staging folder and renaming it.

        The operation is idempotent and never leaves this folder partially written.
        """
        if not self.exists():
            staging = self.parent / f"{_STAGING_PREFIX}{uuid.uuid4().hex}"
            write_fn(staging)
            staging.make().move_to(self)

    def remember(self, compute_fn: Callable[[], object]) -> str:
        """Return the short value persisted in this folder, calling ``compute_fn`` on first use."""
        self.create_once(lambda staging: (staging / str(compute_fn())).make())
        return self.children()[0].name

    def make_scratch(self, prefix: str) -> "Folder":
        """Create a new, uniquely named subfolder that is removed when the application exits."""
        scratch = (self / f"{prefix}-{uuid.uuid4().hex}").make()
        scratch._file_system.deleteOnExit(scratch._hadoop_path)
        return scratch

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the shared folder configured for intermediate data.

    The setting is required except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if path is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        path = (
            Folder(spark, f"file://{tempfile.gettempdir()}")
            .make_scratch("motewatch")
            .path
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def get_output_folder(spark: SparkSession, path: str | None) -> Folder:
    """Return a job's output folder: ``path``, or a scratch folder removed on application exit."""
    return (
        get_shared_folder(spark).make_scratch("job")
        if path is None
        else Folder(spark, path)
    )


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder so that the result survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table in the shared folder and read it back.

    Prefer this to ``cut_lineage`` for large data and in loops. The table is compressed, upstream
    shuffle files are released, and the optimizer sees its actual size, whereas a checkpoint keeps
    a size estimate that each subsequent join multiplies.
    """
    spark = df.sparkSession
    table_folder = get_shared_folder(spark).make_scratch("table")
    with overridden(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.mode("append").parquet(table_folder.path)
    return spark.read.schema(df.schema).parquet(table_folder.path)
