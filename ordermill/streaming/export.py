"""Streaming export of orders to the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ordermill.functions.dates import month_start
from ordermill.lake import layout
from ordermill.lake.dataset import LakeDataset
from ordermill.operators.curation import curate_orders, valid_completed
from ordermill.operators.extraction import with_customers
from ordermill.schemas import CURATED
from ordermill.streaming.job import StreamJob


class ContinuousExport(StreamJob):
    """Streaming job that appends valid, completed orders to the lake's monthly partitions.

    Spark's file sink records each committed batch's files in a metadata log that readers use, which
    provides exactly-once output. This job must therefore be the dataset's only writer.
    """

    def __init__(self, folder: str, customers: DataFrame, lake: LakeDataset) -> None:
        super().__init__(lake.spark, folder)
        self.customers = customers
        self.lake = lake

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        extract = with_customers(stream, self.customers)
        valid_orders = valid_completed(
            curate_orders(extract, processed_at=F.current_timestamp())
        )
        return (
            layout.rebalance_by_partition(valid_orders, month_start("ordered_at"))
            .transform(layout.to_stored)
            .writeStream.format("parquet")
            .partitionBy(*layout.PARTITION_COLUMNS)
            .option("path", self.lake.uri)
        )

    def result(self) -> DataFrame:
        return self.lake.read(CURATED).select(*CURATED.names, self.lake.path_column())
