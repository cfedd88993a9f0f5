"""Topics of keyed messages, backed by Kafka or by a folder that emulates it.

Both backends provide `seq`, `msg_key`, `msg_value` and `arrived_at`, starting from the earliest message. Topics
ordered only by offset, as on Kafka, also have `msg_partition` and `msg_offset`; see `operators.arrival`.
"""

import json
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.folders import Folder
from tillbook.operators.arrival import with_arrival, with_seq
from tillbook.schemas import MESSAGE_DDL, OFFSET_MESSAGE_DDL

KAFKA_SCHEME = "kafka://"

# The topic that the shop publishes its sales to.
DEFAULT_TOPIC = "financial_transactions"


class Backlog(NamedTuple):
    """A summary of the messages that a consumer hasn't processed yet."""

    n_messages: int
    newest_arrival: datetime | None


def _utc_timestamp_ntz_sql(timestamp_expr: str) -> str:
    micros = f"unix_micros({timestamp_expr})"
    return (
        f"timestamp_ntz'1970-01-01' + make_dt_interval(int({micros} div 86400000000), 0, 0,"
        f" cast({micros} % 86400000000 AS decimal(12, 0)) / 1000000)"
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to messages."""
    messages = records.selectExpr(
        "string(key) AS msg_key",
        "string(value) AS msg_value",
        f"{_utc_timestamp_ntz_sql('`timestamp`')} AS arrived_at",
        "`partition` AS msg_partition",
        "`offset` AS msg_offset",
    )
    return with_seq(messages)


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to rows for Spark's Kafka sink.

    Kafka assigns offsets in arrival order and routes each key to one partition. Ordering by `seq` or `place`
    is therefore preserved only if a single task sends all messages for a key.
    """
    if sort_columns := [name for name in ("seq", "place") if name in messages.columns]:
        messages = messages.repartition("msg_key").sortWithinPartitions(*sort_columns)
    return messages.selectExpr("msg_key AS key", "msg_value AS value")


@dataclass(frozen=True)
class KafkaTopic:
    """Needs Spark's Kafka connector. `options` go to it unchanged, `kafka.group.id` for example."""

    servers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)

    def read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.readStream.format("kafka").options(**self.read_options()).load()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return with_arrival(
            from_kafka_records(
                spark.read.format("kafka").options(**self.read_options()).load()
            )
        )

    def publish(self, messages: DataFrame, delivery: str | None = None) -> None:
        """Publish messages with at-least-once semantics: Spark's Kafka sink can't deduplicate by `delivery`."""
        to_kafka_records(messages).write.format("kafka").options(
            **self.write_options()
        ).mode("append").save()

    def gauge(self, spark: SparkSession) -> "OffsetGauge":
        return OffsetGauge()


class OffsetGauge:
    """Tracks Kafka consumer lag as of the start of the last batch."""

    def __init__(self):
        self._n_messages = 0

    def applied(
        self, n_messages: int, first_seq: int, source_progress: Mapping
    ) -> None:
        latest_offsets = _parse_offsets(source_progress, "latestOffset")
        end_offsets = (
            _parse_offsets(source_progress, "endOffset") if latest_offsets else {}
        )
        self._n_messages = sum(
            offset - end_offsets.get(partition, 0)
            for partition, offset in latest_offsets.items()
        )

    def caught_up(self) -> None:
        self._n_messages = 0

    def backlog(self) -> Backlog:
        return Backlog(self._n_messages, datetime.now(UTC).replace(tzinfo=None))


def _parse_offsets(
    source_progress: Mapping, field_name: str
) -> dict[tuple[str, str], int]:
    topics = source_progress.get(field_name) or {}
    topics = json.loads(topics) if isinstance(topics, str) else topics
    return {
        (topic, partition): offset
        for topic, offsets in topics.items()
        for partition, offset in offsets.items()
    }


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet under `<path>/<delivery>/partition=<n>`. `options` are passed to Spark's file source.

    With `has_offsets`, the folder is a read-only copy of a Kafka topic that stores offsets instead of `seq`.
    """

    path: str
    partitions: int = 8
    options: Mapping[str, str] = field(default_factory=dict)
    has_offsets: bool = False

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._load(spark, spark.readStream)

    def read(self, spark: SparkSession) -> DataFrame:
        messages = self._load(spark, spark.read)
        return with_arrival(messages) if self.has_offsets else messages

    def gauge(self, spark: SparkSession) -> "FileGauge":
        return FileGauge(lambda: self._load(spark, spark.read))

    def _load(self, spark: SparkSession, reader) -> DataFrame:
        folder = Folder(spark, self.path)
        if not folder.exists():
            folder.make()
        reader = reader.schema(OFFSET_MESSAGE_DDL if self.has_offsets else MESSAGE_DDL)
        messages = reader.options(recursiveFileLookup=True, **self.options).parquet(
            self.path
        )
        return with_seq(messages) if self.has_offsets else messages

    def publish(self, messages: DataFrame, delivery: str | None = None) -> None:
        """Publish messages atomically, hash-partitioned by key. Repeating a `delivery` ID is a no-op.

        Existing `seq` and `arrived_at` columns are preserved. Otherwise messages are timestamped on publish, as
        a broker would do, and numbered by `place` if present, or else in input order.
        """
        spark = messages.sparkSession
        folder = Folder(spark, self.path)
        delivery = delivery or uuid.uuid4().hex
        if folder.exists(delivery):
            return
        if "seq" not in messages.columns:
            last_seq = (
                self.read(spark).agg(F.max("seq")).first()[0]
                if folder.last_name()
                else None
            )
            position = (
                F.col("place")
                if "place" in messages.columns
                else F.monotonically_increasing_id()
            )
            messages = messages.withColumn("seq", position + (last_seq or 0) + 1)
        if "arrived_at" not in messages.columns:
            messages = messages.selectExpr(
                "*", f"{_utc_timestamp_ntz_sql('now()')} AS arrived_at"
            )
        staging_dir = folder.draft("_sending")
        messages.selectExpr(
            "seq",
            "msg_key",
            "msg_value",
            "arrived_at",
            f"pmod(hash(msg_key), {self.partitions}) AS partition",
        ).write.partitionBy("partition").parquet(folder.path(staging_dir))
        folder.publish(staging_dir, delivery)


class FileGauge:
    """Tracks consumer lag on a folder topic as total minus processed messages, counting each file only once."""

    def __init__(self, load_messages: Callable[[], DataFrame]):
        self._load = load_messages
        self._counted: set[str] = set()
        self._whole = Backlog(0, None)
        self._n_applied: int | None = None

    def applied(
        self, n_messages: int, first_seq: int, source_progress: Mapping
    ) -> None:
        if self._n_applied is None:
            self._n_applied = self._load().filter(F.col("seq") < first_seq).count()
        self._n_applied += n_messages

    def caught_up(self) -> None:
        self._n_applied = max(self._n_applied or 0, self._whole.n_messages)

    def backlog(self) -> Backlog:
        messages = self._load()
        if new_files := set(messages.inputFiles()) - self._counted:
            added_df = messages.sparkSession.read.schema(
                "arrived_at timestamp_ntz"
            ).parquet(*map(unquote, new_files))
            n_added, latest_arrival = added_df.selectExpr(
                "count(*)", "max(arrived_at)"
            ).first()
            latest_arrival = max(
                filter(None, (latest_arrival, self._whole.newest_arrival)), default=None
            )
            self._whole, self._counted = (
                Backlog(self._whole.n_messages + n_added, latest_arrival),
                self._counted | new_files,
            )
        return self._whole._replace(
            n_messages=max(0, self._whole.n_messages - (self._n_applied or 0))
        )


Topic = KafkaTopic | FolderTopic


def resolve_topic(address: str, options: Mapping[str, str] | None = None) -> Topic:
    """Return a `KafkaTopic` for `kafka://host:port[,host:port]/name`, or a `FolderTopic` for any other address."""
    if not address.startswith(KAFKA_SCHEME):
        return FolderTopic(address, options=options or {})
    servers, _, name = address.removeprefix(KAFKA_SCHEME).partition("/")
    return KafkaTopic(servers, name or DEFAULT_TOPIC, options or {})
