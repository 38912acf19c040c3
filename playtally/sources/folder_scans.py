"""Arrow and Hadoop scans that read whole files from game directories without skipping any.

Both take a `root`, a glob for the game directories under it (None if the root is the only one), and
the paths of the stats directory and cache file relative to a game directory. Both return `(folder,
name, body)` rows for the stats directory entries and the cache files, whose name is null. The body
is null for non-`.json` or unreadable entries. A missing stats directory raises FileNotFoundError.
"""

from __future__ import annotations

import fnmatch
import re
from collections.abc import Iterator
from contextlib import suppress
from urllib.parse import quote, unquote

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.session import default_settings, materialize
from playtally.sources.filesystem import HadoopFiles, escape_glob

_SUFFIX = ".json"
_FILES_PER_TASK = 4096
_FILES_PER_BATCH = 256


def open_with_arrow(root: str) -> tuple[FileSystem, str] | None:
    """Resolve a full directory URI to an Arrow file system and path, or None if it needs Hadoop."""
    with suppress(OSError, pa.ArrowException):
        fs, path = FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", root), safe="/:@"))
        if fs.get_file_info(path).type == FileType.Directory:
            return fs, path
    return None


def scan_on_executors(
    spark: SparkSession,
    root: tuple[FileSystem, str],
    dir_glob: str | None,
    stats_dir: str,
    cache_file: str,
) -> DataFrame:
    """List and read files on the executors with Arrow, keeping the listing in a DataFrame."""
    (fs, base_path), parallelism = root, spark.sparkContext.defaultParallelism

    def build_path(*parts: str) -> str:
        return "/".join([base_path, *filter(None, parts)])

    def list_entries(path: str) -> Iterator[str]:
        for entry in fs.get_file_info(FileSelector(path)):
            try:
                name = entry.base_name
            except UnicodeDecodeError as exc:
                name = exc.object.decode(errors="backslashreplace")
            yield name + "/" if entry.type == FileType.Directory else name

    def list_folders(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches = (
            fnmatch.filter(list_entries(base_path), dir_glob + "/")
            if dir_glob
            else ["/"]
        )
        yield pa.record_batch(
            {"folder": pa.array([name[:-1] for name in matches], "string")}
        )

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in (
            folder for batch in batches for folder in batch["folder"].to_pylist()
        ):
            has_stats = (
                fs.get_file_info(build_path(folder, stats_dir)).type
                == FileType.Directory
            )
            entries = list_entries(build_path(folder, stats_dir)) if has_stats else ()
            names = pa.array([None, *entries], "string")
            columns = (
                pa.repeat(folder, len(names)),
                names,
                pa.repeat(has_stats, len(names)),
            )
            yield pa.record_batch(list(columns), ["folder", "name", "is_whole"])

    def read_file(folder: str, name: str | None) -> bytes | None:
        if name is None or name.endswith(_SUFFIX):
            path = (
                build_path(folder, cache_file)
                if name is None
                else build_path(folder, stats_dir, name)
            )
            with suppress(OSError), fs.open_input_stream(path, None) as stream:
                return stream.read()
        return None

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(_FILES_PER_BATCH):
                bodies = map(read_file, *chunk.to_pydict().values())
                yield chunk.append_column("body", pa.array(bodies, pa.binary()))

    folders_df = spark.range(1, numPartitions=1).mapInArrow(
        list_folders, "folder string"
    )
    schema = "folder string, name string, is_whole boolean"
    listing_df = materialize(
        folders_df.repartition(parallelism, "folder").mapInArrow(list_files, schema)
    )
    num_files, invalid_dir = listing_df.agg(
        F.count("*"), F.min(F.expr("if(is_whole, NULL, folder)"))
    ).first()
    if invalid_dir is not None:
        raise FileNotFoundError(f"No {stats_dir} folder in {build_path(invalid_dir)}")
    num_partitions = max(parallelism, num_files // _FILES_PER_TASK)
    paths_df = listing_df.select("folder", "name").repartition(
        num_partitions, "folder", "name"
    )
    files_df = paths_df.mapInArrow(
        read_files, "folder string, name string, body binary"
    )
    # Live directories can change, so checkpoint the result to read each file only once.
    return materialize(files_df.withColumn("body", F.col("body").cast("string")))


def _read_hadoop_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Return `(path, body)` for the files at or under the paths matching `pattern`.

    Spark's scan lists empty files without reading them and omits hidden files entirely, so both
    are added separately.
    """
    fs, body_by_path = HadoopFiles(spark), {}
    for path in fs.children(pattern, f"[._]*{_SUFFIX}"):
        body_by_path[path] = None
        with suppress(Py4JJavaError, IllegalArgumentException):
            body_by_path[path] = fs.read_bytes(path)
    scanned_df = spark.createDataFrame([], "path string, value string")
    if fs.count(pattern):
        settings = {"spark.sql.streaming.fileStreamSink.ignoreMetadata": "true"}
        with default_settings(spark, settings):
            # recursiveFileLookup is only set to disable partition discovery on subdirectories.
            reader = spark.read.options(
                ignoreCorruptFiles=True, ignoreMissingFiles=True
            )
            text_df = reader.text(pattern, wholetext=True, recursiveFileLookup=True)
        body_by_path |= dict.fromkeys(
            unquote(uri).replace(":///", ":/", 1) for uri in text_df.inputFiles()
        )
        path = F.url_decode(
            F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
        )
        json_df = text_df.filter(F.col("_metadata.file_name").endswith(_SUFFIX))
        scanned_df = json_df.select(path.alias("path"), "value")
    paths = pa.array(body_by_path, "string")
    contents = pa.array(body_by_path.values(), "binary")
    listing = pa.table({"path": paths, "own": contents})
    body = F.coalesce("value", F.col("own").cast("string")).alias("body")
    return (
        spark.createDataFrame(listing)
        .join(scanned_df, "path", "full")
        .select("path", body)
    )


def scan_through_hadoop(
    spark: SparkSession,
    root: str,
    dir_glob: str | None,
    stats_dir: str,
    cache_file: str,
) -> DataFrame:
    """Read files with Spark's scan, which supports any Hadoop URI but lists on the driver."""
    fs = HadoopFiles(spark)
    game_glob = f"{escape_glob(root)}/{dir_glob}" if dir_glob else escape_glob(root)
    stats_glob = f"{game_glob}/{escape_glob(stats_dir)}"
    if fs.count(stats_glob) < fs.count(game_glob):
        invalid_dir = next(
            d for d in fs.matching(game_glob) if not fs.is_folder(f"{d}/{stats_dir}")
        )
        raise FileNotFoundError(f"No {stats_dir} folder in {invalid_dir}")
    relative_path = F.substr("path", F.lit(len(root) + (2 if dir_glob else 1)))
    folder = F.substring_index(relative_path, "/", 1)
    name = F.substr(relative_path, F.length(folder) + len(stats_dir) + 3)
    stats_df = _read_hadoop_files(spark, stats_glob)
    cache_df = _read_hadoop_files(spark, f"{game_glob}/{escape_glob(cache_file)}")
    files_df = stats_df.select(folder, name, "body").union(
        cache_df.select(folder, F.lit(None), "body")
    )
    return materialize(files_df.toDF("folder", "name", "body"))
