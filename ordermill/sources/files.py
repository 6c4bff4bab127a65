"""Inspection of a raw table's file metadata on the executors, without scanning rows."""

import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_MAX_FOOTER_BYTES = 16 << 20


def find_differing_schemas(spark: SparkSession, table_path: str) -> list[StructType]:
    """Return the distinct Parquet schemas under ``table_path``, or an empty list if all match.

    Spark infers a table's schema from one file and reads columns missing from other files as null.
    To detect schema drift, tasks read every footer and pick one sample file per schema. On a
    filesystem that only Spark can access, this requires fetching the files in full.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def fingerprint(path: str, end: bytes | None = None) -> str | None:
            if end is not None:
                footer = pq.read_metadata(pa.BufferReader(end))
            else:
                try:
                    fs, fs_path = FileSystem.from_uri(
                        quote(path, ":/@").replace("s3a:", "s3:", 1)
                    )
                    footer = pq.read_metadata(fs_path, filesystem=fs)
                except (OSError, pa.ArrowException):
                    return None
            columns = [
                (col.path, col.physical_type, str(col.logical_type))
                for col in footer.schema
            ]
            return hashlib.sha256(repr(sorted(columns)).encode()).hexdigest()

        for batch in batches:
            hashes = pa.array(
                [fingerprint(**file) for file in batch.to_pylist()], pa.string()
            )
            yield pa.record_batch([hashes, batch["path"]], ["schema", "path"])

    def collect_sample_paths(files: DataFrame) -> dict[str | None, str]:
        fingerprints = files.mapInArrow(
            fingerprint_batches, "schema string, path string"
        )
        return dict(fingerprints.groupBy("schema").agg(F.min("path")).collect())

    listing = _list_files(spark, table_path)
    sample_paths = collect_sample_paths(listing.select("path"))
    if None in sample_paths:
        tail_bytes = F.substring("content", -_MAX_FOOTER_BYTES, _MAX_FOOTER_BYTES)
        sample_paths = collect_sample_paths(
            listing.select("path", tail_bytes.alias("end"))
        )
    if len(sample_paths) == 1:
        return []
    return [
        spark.read.option("basePath", table_path).parquet(path).schema
        for path in sorted(sample_paths.values())
    ]


def compute_folder_signature(spark: SparkSession, table_path: str) -> str:
    """Return a checksum that changes if a file in ``table_path`` is added, replaced or removed."""
    checksum = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return str(_list_files(spark, table_path).agg(checksum).first()[0])


def _list_files(spark: SparkSession, table_path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(table_path)
    )
