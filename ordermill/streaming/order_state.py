"""Streaming jobs that maintain the latest state of each order from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.lake.conversion import cast_to_schema
from ordermill.operators.changes import STATE_ORDER, order_states
from ordermill.schemas import FLAG, ID, ORDERS, TIMESTAMP_NTZ, schema
from ordermill.streaming.job import TableJob
from ordermill.streaming.tables import SEED_BATCH_ID

_ORDER_STATE_SCHEMA = schema(
    ORDERS, is_deleted=FLAG, last_change_id=ID, last_changed_at=TIMESTAMP_NTZ
)


class OrderUpsert(TableJob):
    """Upserts the latest change for each order in the feed.

    Spark's state store tracks the latest change, so a batch never reads the table. Deleted orders
    are kept as tombstones, so an older change cannot restore them.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.states = self.table("states", _ORDER_STATE_SCHEMA, ["order_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return order_states(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.states.add(batch_id, batch)

    def result(self) -> DataFrame:
        return self.states.read()


class RetractionJob(TableJob):
    """Base class for jobs that retract an order's previous values when it changes.

    ``orders`` is the initial snapshot that the feed applies to. It is loaded on the first run into
    a table sorted by order id; each batch then reads only the Parquet pages containing its orders.
    """

    def __init__(self, folder: str, orders: DataFrame) -> None:
        super().__init__(orders.sparkSession, folder)
        self.orders = orders.select(ORDERS.names)
        state_schema = schema(_ORDER_STATE_SCHEMA, before=ORDERS)
        self.states = self.table("states", state_schema, ["order_id"], index="order_id")

    def starting_orders(self) -> DataFrame:
        """Seed the state table with the initial snapshot and return the stored rows."""
        snapshot = self.orders.select(cast_to_schema(self.orders, self.states.schema))
        return self.states.replace(SEED_BATCH_ID, snapshot)

    def revisions(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Upsert the batch and return its after (``sign`` 1) and before (``sign`` -1) images.

        An image's values are null if the order does not exist at that point.
        """
        # Snapshot rows have a null version, which sorts before that of any change.
        version = F.struct(*STATE_ORDER)
        images = (
            self.states.look_up(batch_id, batch)
            .drop("before")
            .withColumn("known_version", version)
            .unionByName(order_states(batch), allowMissingColumns=True)
            .groupBy("order_id")
            .agg(
                F.max_by(F.struct(*_ORDER_STATE_SCHEMA.names), version).alias("after"),
                F.max_by(F.struct(*ORDERS.names), "known_version").alias("before"),
            )
        )
        stored = self.states.add(batch_id, images.select("after.*", "before"))
        after_images = stored.select(*ORDERS.names, F.lit(1).alias("sign"))
        return after_images.union(stored.select("before.*", F.lit(-1)))
