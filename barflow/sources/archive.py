"""Read Parquet archives written by single-machine downloaders, which store the symbol only in the file path."""

from collections.abc import Callable
from urllib.parse import quote, unquote

from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    regexp_extract,
    replace,
    substring_index,
    translate,
    url_decode,
)

from barflow.functions.times import EPOCH, MICROSECOND, interval, time_literal
from barflow.schemas import OHLCV, OHLCV_FIELDS
from barflow.sources.files import Location
from barflow.sources.tables import require_exists
from barflow.sources.workspace import new_folder

# Spark has no nanosecond timestamp type, so read the underlying integer.
_FILE_SCHEMA = f"timestamp bigint, {OHLCV_FIELDS}"

_READ_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.parquet",
    # Hadoop's default local file system cannot build the checksum path for a file name that contains a colon.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_COPY_PREFIX = "copy-"


def resolve_arrow_path(location: Location) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a location. Paths without a scheme are resolved by Hadoop."""
    return fs.FileSystem.from_uri(location.uri().replace("s3a://", "s3://", 1))


def symbol_from_folder(path: Column) -> Column:
    """Extract the symbol from ``.../symbol=<percent-encoded symbol>/<file>``. Lossless for any symbol."""
    return _percent_decode(
        regexp_extract(path, r"(?:^|/)(?:symbol=)?([^/]*)/[^/]*\z", 1)
    )


def symbol_from_file_name(path: Column) -> Column:
    """Extract the symbol ``AAA/BBB`` from ``.../AAA_BBB_1m.parquet``. Only valid for symbols without underscores."""
    return translate(regexp_extract(path, r"([^/]*)_[^_/]*\z", 1), "_", "/")


def read_series_files(
    archive: Location, extract_symbol: Callable[[Column], Column] = symbol_from_folder
) -> DataFrame:
    """Recursively read all bars in an archive, along with their source ``file_name``.

    Files contain a nanosecond ``timestamp`` and the OHLCV columns as doubles.
    """
    require_exists(
        archive, "Expected an archive with one folder of Parquet files per symbol."
    )
    df = _scan(archive)
    if staging_folder := _copy_hidden_files(archive, df.inputFiles()):
        path = _percent_decode(replace("path", lit(f"/{_COPY_PREFIX}"), lit("/")))
        df = df.union(_scan(staging_folder).withColumn("path", path))
    timestamp = time_literal(EPOCH) + interval(MICROSECOND) * expr("timestamp div 1000")
    file_name = substring_index("path", "/", -1).alias("file_name")
    return df.select(
        extract_symbol(col("path")).alias("symbol"),
        timestamp.alias("timestamp"),
        *OHLCV,
        file_name,
    )


def _scan(folder: Location) -> DataFrame:
    df = (
        folder.spark.read.schema(_FILE_SCHEMA)
        .options(**_READ_OPTIONS)
        .parquet(folder.path)
    )
    return df.withColumn("path", _percent_decode(col("_metadata.file_path")))


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


def _copy_hidden_files(archive: Location, input_files: list[str]) -> Location | None:
    """Stage renamed copies of hidden files. Spark skips names starting with a dot or underscore, as some symbols do."""
    source_fs, root = resolve_arrow_path(archive)
    visible_paths = {unquote(uri).partition(f"{root}/")[2] for uri in input_files}
    all_files = (
        entry
        for entry in source_fs.get_file_info(fs.FileSelector(root, recursive=True))
        if entry.is_file
    )
    hidden_paths = {
        entry.path.removeprefix(f"{root}/")
        for entry in all_files
        if entry.extension == "parquet"
    } - visible_paths
    if not hidden_paths:
        return None
    staging_folder = new_folder(archive.spark, "scratch")
    target_fs, target_root = resolve_arrow_path(staging_folder)
    for path in hidden_paths:
        target_path = "/".join(
            [
                target_root,
                *(_COPY_PREFIX + quote(name, safe="") for name in path.split("/")),
            ]
        )
        target_fs.create_dir(target_path.rpartition("/")[0])
        fs.copy_files(
            f"{root}/{path}",
            target_path,
            source_filesystem=source_fs,
            destination_filesystem=target_fs,
        )
    staging_folder.delete_on_exit()
    return staging_folder
