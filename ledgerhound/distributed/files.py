"""File utilities that complement Spark's readers and work on any Hadoop file system."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, regexp_replace


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file of ``df``, keeping the listing in the JVM."""
    spark = df.sparkSession
    paths = Column(spark._jvm.org.apache.spark.sql.functions.lit(df._jdf.inputFiles()))
    paths_df = spark.range(0, 1, numPartitions=1).select(explode(paths).alias("path"))
    return paths_df.withColumn("path", regexp_replace("path", r"^(\w+):///", "$1:/"))


class HadoopFileSystem:
    """Wrapper around the Hadoop ``FileSystem`` for a given location."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Check whether a file or directory exists."""
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """List a directory's entry names in sorted order, excluding those Spark treats as hidden."""
        if not self.exists(directory):
            return []
        names = [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        ]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_path = f"{path.rsplit('/', 1)[0]}/_{uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def remove(self, path: str) -> None:
        """Recursively delete a path. Intended for scratch directories the caller just created."""
        self._system.delete(self._path(path), True)
