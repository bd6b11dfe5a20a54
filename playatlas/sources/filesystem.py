"""File operations that Spark's readers and writers don't provide, for any Hadoop-compatible file system."""

import posixpath
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified path, including the file system scheme."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    filesystem, hadoop_path = _resolve(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    filesystem, hadoop_path = _resolve(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def list_input_files(df: DataFrame) -> DataFrame:
    """Return each input file's URL-encoded URI as ``address``. The list is parallelized directly from the JVM."""
    spark = df.sparkSession
    scala_uris = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(df._jdf.inputFiles())
    java_uris = getattr(
        spark._jvm, "scala.jdk.javaapi.CollectionConverters"
    ).asJavaCollection(scala_uris)
    java_rdd = spark._jsc.parallelize(
        getattr(spark._jvm, "java.util.ArrayList")(java_uris)
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    dataset = spark._jsparkSession.createDataset(java_rdd.rdd(), string_encoder)
    return DataFrame(dataset.toDF(), spark).toDF("address")


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> int:
    """Hash the file metadata under ``paths`` to detect added, removed or rewritten files. No content is read."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return (
        files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
        or 0
    )


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it doesn't exist and return its fully qualified path."""
    filesystem, hadoop_path = _resolve(spark, path)
    filesystem.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def _write_temp_file(spark: SparkSession, path: str, text: str) -> str:
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    filesystem, hadoop_path = _resolve(spark, temp_path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    return temp_path


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. An existing file is never overwritten."""
    filesystem, hadoop_path = _resolve(spark, path)
    _, temp_path = _resolve(spark, _write_temp_file(spark, path, text))
    if filesystem.exists(hadoop_path) or not filesystem.rename(temp_path, hadoop_path):
        filesystem.delete(temp_path, False)
        raise FileExistsError(f"another writer has created {path}")


def move_into_place(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the completed file ``draft`` to ``path``, overwriting any existing file."""
    (filesystem, source), (_, target) = _resolve(spark, draft), _resolve(spark, path)
    if not filesystem.rename(source, target):
        # HDFS and object stores need an explicit OVERWRITE option to rename onto an existing file.
        rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
        file_context.getFileContext(filesystem.getUri(), filesystem.getConf()).rename(
            source, target, options
        )


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, atomically replacing any existing version."""
    move_into_place(spark, _write_temp_file(spark, path, text), path)


class ManagedFolder:
    """A uniquely named folder owned by this run. It is the only kind of folder the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.name = f"{label}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        self.path = posixpath.join(parent, self.name)

    def discard(self) -> None:
        """Delete the folder recursively."""
        filesystem, hadoop_path = _resolve(self._spark, self.path)
        filesystem.delete(hadoop_path, True)
