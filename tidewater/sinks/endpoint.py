"""Delivery of byte payloads to an external endpoint, partition by partition in parallel.

The endpoint is reached through a caller-supplied ``connect(partition_id)`` factory returning an
object with ``send(bytes)`` and ``close()``; each task opens its own connection, so delivery
scales with the number of partitions and nothing passes through the Spark driver.  Records are
sent back to back with no delimiter.  Delivery is at-least-once: a retried task sends its
partition again.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tidewater.shipping import ship_by_value

ship_by_value(__name__)


def deliver(df: DataFrame, payload: str, connect) -> None:
    """Send every ``payload`` value of a table to the endpoint."""

    def send_partition(rows):
        ctx = TaskContext.get()
        conn = connect(ctx.partitionId() if ctx else 0)
        try:
            for row in rows:
                conn.send(bytes(row[0]))
        finally:
            conn.close()

    df.select(payload).foreachPartition(send_partition)


class EndpointWriter:
    """``writeStream.foreach`` writer sending the ``payload`` column of each record."""

    def __init__(self, connect, payload: str = "payload"):
        self.connect = connect
        self.payload = payload
        self.conn = None

    def open(self, partition_id, epoch_id):
        self.conn = self.connect(partition_id)
        return True

    def process(self, row):
        self.conn.send(bytes(row[self.payload]))

    def close(self, error):
        if self.conn is not None:
            self.conn.close()


class StoredEndpoint:
    """An endpoint that keeps each message it receives as a row ``payload`` of a Parquet table.

    ``folder`` must be reachable from all executors.  A connection writes a file of its own, which
    readers see once it is closed; messages that a retried task sends again are there twice.
    """

    SCHEMA = pa.schema([("payload", pa.binary())])
    MESSAGES_PER_WRITE = 1 << 16

    def __init__(self, folder: str):
        self.files, path = fs.FileSystem.from_uri(folder)
        self.files.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.parquet"
        self.open_name, self.closed_name = f"{path}/_{name}", f"{path}/{name}"
        self.writer = pq.ParquetWriter(self.open_name, self.SCHEMA, filesystem=self.files)
        self.waiting: list[bytes] = []

    def send(self, data: bytes) -> None:
        self.waiting.append(data)
        if len(self.waiting) == self.MESSAGES_PER_WRITE:
            self.write()

    def write(self) -> None:
        self.writer.write_table(pa.table([self.waiting], schema=self.SCHEMA))
        self.waiting = []

    def close(self) -> None:
        self.write()
        self.writer.close()
        self.files.move(self.open_name, self.closed_name)
