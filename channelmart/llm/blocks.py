"""Shared storage for row blocks, written once instead of shuffled to every task that needs them."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyarrow.parquet import ParquetFile
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from channelmart.session import create_scratch_folder
from channelmart.sources.walk import to_arrow_uri


@dataclass(frozen=True)
class BlockStore:
    """A Parquet table in shared scratch space, partitioned by the integer column ``key``.

    Spark commits the table before any task reads it, so a retried task sees the same rows.
    """

    uri: str
    key: str
    schema: pa.Schema

    @classmethod
    def store(cls, df: DataFrame, key: str) -> BlockStore:
        """Write ``df`` without a shuffle. Each block should span only a few input partitions."""
        scratch_dir = create_scratch_folder(df.sparkSession, "blocks")
        df.write.mode("append").partitionBy(key).parquet(scratch_dir)
        return cls(to_arrow_uri(scratch_dir), key, to_arrow_schema(df.drop(key).schema))

    def read(self, block_id: int) -> pa.Table:
        """Read a block's rows, unordered and without the key column. A missing block is empty."""
        filesystem, root = FileSystem.from_uri(self.uri)
        selector = FileSelector(f"{root}/{self.key}={block_id}", allow_not_found=True)
        tables = []
        for file_info in filesystem.get_file_info(selector):
            if file_info.extension == "parquet":
                with filesystem.open_input_file(file_info.path) as file:
                    tables.append(ParquetFile(file).read(use_threads=False))
        return pa.concat_tables(tables) if tables else self.schema.empty_table()
