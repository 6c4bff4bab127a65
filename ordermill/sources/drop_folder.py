"""Ingestion of uploads that arrive as files in a drop folder instead of as table rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.times import to_utc_ntz
from ordermill.paths import resolve_hadoop_path
from ordermill.session import materialize, create_small_df
from ordermill.sources.reader import Sources
from ordermill.sources.schemas import ORDER_UPLOADS, Source


class DropFolder(Sources):
    """Reader for the tables at ``location`` that ingests uploads from ``<drop>/<sender>/<name>``.

    A file stream reads each path once and would miss a file re-uploaded under the same name, so
    every version of every file, regardless of name, is first copied to the ``archive`` table.
    """

    def __init__(self, spark: SparkSession, location: str, drop: str, archive: str):
        super().__init__(spark, location)
        self.drop = str(drop)
        self.archive = str(archive)

    def fetch(self) -> None:
        """Append new or modified files to the archive. Older files are not opened."""
        fs, archive_path = resolve_hadoop_path(self.spark, self.archive)
        if not fs.exists(archive_path):
            create_small_df(self.spark, [], ORDER_UPLOADS.schema).write.parquet(
                self.archive
            )
        files = self.spark.read.format("binaryFile").load(
            self.drop, recursiveFileLookup=True
        )
        files = files.withColumn(
            "upload_id", F.xxhash64("path", "length", "modificationTime")
        )
        archived = self.spark.read.schema(ORDER_UPLOADS.schema).parquet(self.archive)
        new_files = materialize(
            files.drop("content").join(archived, "upload_id", "left_anti")
        )
        [min_mtime] = new_files.agg(F.min(F.unix_micros("modificationTime"))).first()
        if min_mtime is not None:
            recent = files.filter(
                F.col("modificationTime") >= F.timestamp_micros(F.lit(min_mtime))
            )
            _as_uploads(recent.join(new_files, "upload_id", "left_semi")).write.parquet(
                self.archive, "append"
            )

    def _folder(self, source: Source) -> str | None:
        return self.archive if source == ORDER_UPLOADS else super()._folder(source)


def _as_uploads(files: DataFrame) -> DataFrame:
    path_parts = F.split("path", "/")
    return files.select(
        "upload_id",
        F.element_at(path_parts, -1).alias("file_name"),
        F.element_at(path_parts, -2).try_cast("bigint").alias("customer_id"),
        to_utc_ntz("modificationTime").alias("uploaded_at"),
        F.col("content").cast("string"),
    )
