"""File operations that Spark's readers and writers lack, for any Hadoop file system."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A path and its Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        return self._fs.getFileStatus(self._path).getLen()

    def row_groups(self) -> int:
        """Return the number of row groups in this Parquet file, which limits how far it can be split."""
        reader = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        return reader.readFooter(self._fs.getConf(), self._path).getBlocks().size()

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, text: str) -> None:
        """Atomically create a small text file. It must not exist yet."""
        temp_path = self._path_class(
            self._path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(bytearray(text.encode()))
        self._publish(temp_path)

    def publish_concatenation(self, parts_folder: "Location") -> None:
        """Atomically create this file by concatenating the lines of a folder's part files in name order.

        A single task streams them through an executor. A byte order mark at the start of a part file is stripped.
        """
        lines = parts_folder._part_lines()
        if not lines.getNumPartitions():
            self.publish_text("")
            return
        temp_folder = TemporaryFolder(
            self._spark, self._path.getParent().toString(), prefix="_draft-"
        )
        try:
            lines.coalesce(1).saveAsTextFile(temp_folder.path)
            self._publish(self._path_class(temp_folder._path, "part-00000"))
        finally:
            temp_folder.remove()

    def _part_lines(self):
        """Return a JVM RDD of lines with partitions in part file name order. A DataFrame would order them by size."""
        context = self._spark.sparkContext._jsc
        mapreduce = self._jvm.org.apache.hadoop.mapreduce
        job = mapreduce.Job.getInstance(context.hadoopConfiguration())
        for name in self.children():
            if name.startswith("part-"):
                mapreduce.lib.input.FileInputFormat.addInputPath(
                    job, self._path_class(self._path, name)
                )
        conf = job.getConfiguration()
        # By default a CR would also end a line, and multithreaded listing would make the file order nondeterministic.
        conf.set("textinputformat.record.delimiter", "\n")
        conf.set("mapreduce.input.fileinputformat.list-status.num-threads", "1")
        class_names = (
            "mapreduce.lib.input.TextInputFormat",
            "io.LongWritable",
            "io.Text",
        )
        classes = [
            conf.getClassByName(f"org.apache.hadoop.{name}") for name in class_names
        ]
        return context.newAPIHadoopRDD(conf, *classes).values()

    def _publish(self, temp_path) -> None:
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(f"{self._path.toString()} was written by another job")


class TemporaryFolder(Location):
    """A new folder with a random name. Only temporary folders created by the current run are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        super().__init__(spark, self.path)

    def remove_at_exit(self) -> None:
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove_child(self, name: str) -> None:
        self._fs.delete(self._path_class(self._path, name), True)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


def require_new_path(spark: SparkSession, path: str) -> None:
    """Fail fast with ``FileExistsError`` if the output folder already exists."""
    if Location(spark, path).exists():
        raise FileExistsError(f"output folder {path} already exists")
