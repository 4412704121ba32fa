"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from contextlib import closing

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class Folder:
    """The directory at ``root``, which need not exist. Names are relative to it. There is no delete operation."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root.rstrip("/")
        self._gateway = spark.sparkContext._gateway
        self._hadoop_path = self._hadoop_class("Path")
        self._files = self._path().getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def is_file(self) -> bool:
        """Return whether the root path is a file rather than a directory."""
        return self._files.isFile(self._path())

    def exists(self, name: str = "") -> bool:
        """Return whether a file or directory with the given name exists."""
        return self._files.exists(self._path(name))

    def children(self, name: str = "") -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._path(name))
        )

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        with closing(self._files.open(self._path(name))) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file, raising an error if it already exists."""
        with closing(self._files.create(self._path(name), False)) as stream:
            stream.write(text.encode())

    def join_files(self, source_names: list[str], target_name: str) -> None:
        """Concatenate files into a new file in the given order, streaming them instead of loading them into memory."""
        copy_bytes = self._gateway.jvm.org.apache.hadoop.io.IOUtils.copyBytes
        with closing(
            self._files.create(self._path(target_name), False)
        ) as output_stream:
            for name in source_names:
                with closing(self._files.open(self._path(name))) as input_stream:
                    copy_bytes(
                        input_stream, output_stream, self._files.getConf(), False
                    )

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory, raising ``FileExistsError`` if the target already exists."""
        target_path = self._path(new_name)
        if self._files.exists(target_path) or not self._files.rename(
            self._path(name), target_path
        ):
            raise FileExistsError(f"cannot rename {name} to {new_name} in {self.root}")

    def move_to(self, name: str, destination: "Folder", new_name: str) -> bool:
        """Move a subdirectory to ``destination`` if it is on the same file system. Return whether it was moved."""
        target_path = destination._path(new_name)
        is_same_fs = (
            self._files.getUri().equals(destination._files.getUri())
            and self._files.getScheme() != "viewfs"
        )
        return (
            is_same_fs
            and self._files.mkdirs(target_path.getParent())
            and self._files.rename(self._path(name), target_path)
        )

    def swap_in(self, name: str, path: str, backup_name: str) -> None:
        """Atomically replace the file at ``path`` with ``name``, keeping a backup of the original."""
        source_path = self._path(name)
        target_path = self._hadoop_path(path)
        # Use the raw local file system: a checksum file would make a later manual edit look like corruption.
        fs = (
            self._files.getRawFileSystem()
            if self._files.getScheme() == "file"
            else self._files
        )
        if fs.exists(target_path):
            self._hadoop_class("FileUtil").copy(
                fs, target_path, fs, self._path(backup_name), False, fs.getConf()
            )
        if not fs.rename(source_path, target_path):
            self.rename_over(name, path)

    def rename_over(self, name: str, path: str) -> None:
        """Rename a file to ``path`` with overwrite, for file systems such as HDFS where a plain rename cannot."""
        rename_option_class = self._hadoop_class("Options$Rename")
        rename_options = self._gateway.new_array(rename_option_class, 1)
        rename_options[0] = rename_option_class.OVERWRITE
        file_context = self._hadoop_class("FileContext").getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        file_context.rename(self._path(name), self._hadoop_path(path), rename_options)

    def _hadoop_class(self, name: str) -> JavaClass:
        return getattr(self._gateway.jvm, f"org.apache.hadoop.fs.{name}")

    def _path(self, name: str = "") -> JavaObject:
        return self._hadoop_path(f"{self.root}/{name}")
