"""Read directories of text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.filesystem import join_path, resolve
from tripmill.sources.literals import create_literal_df


def read_text_directory(
    spark: SparkSession, directory: str, skip_name: str | None = None
) -> DataFrame:
    """Read each non-empty top-level file as one row with its ``file_name`` and full, unmodified UTF-8 ``content``."""
    files_df = spark.read.format("binaryFile").load(directory)
    # Spark reports URI-encoded names, where "+" is literal. Escape it so that url_decode does not turn it into a space.
    file_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    if skip_name is not None:
        files_df = files_df.filter(file_name != skip_name)
    files_df = files_df.select(file_name.alias("file_name"), "content")
    if hidden_files := [
        (name, uri)
        for name, uri in _list_hidden_files(spark, directory)
        if name != skip_name
    ]:
        files_df = files_df.union(
            _read_by_uri(
                create_literal_df(spark, hidden_files, "file_name string, uri string")
            )
        )
    return files_df.withColumn("content", F.decode("content", "UTF-8"))


def _list_hidden_files(spark: SparkSession, directory: str) -> list[tuple[str, str]]:
    """List the name and URI of each non-empty file that Spark ignores because of a leading ``_`` or ``.``."""
    filesystem, pattern = resolve(spark, join_path(directory, "[_.]*"))
    paths = [
        status.getPath()
        for status in filesystem.globStatus(pattern)
        if status.isFile() and status.getLen()
    ]
    # Spark already lists names that start with "_" and contain "=", because it treats them as partitions.
    files = [(path.getName(), path.toUri().toASCIIString()) for path in paths]
    return [
        (name, uri) for name, uri in files if not (name.startswith("_") and "=" in name)
    ]


def _read_by_uri(files_df: DataFrame) -> DataFrame:
    # A nested function is pickled by value, so executors do not need this package installed.
    def read_files(batches):
        import pyarrow.fs

        for batch in batches:
            for name, uri in zip(*batch.to_pydict().values()):
                filesystem, path = pyarrow.fs.FileSystem.from_uri(uri)
                with filesystem.open_input_file(path) as file:
                    yield pyarrow.record_batch(
                        {"file_name": [name], "content": [file.read()]}
                    )

    return files_df.mapInArrow(read_files, "file_name string, content binary")
