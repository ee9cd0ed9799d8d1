"""Read and write message topics. An address is ``kafka://<servers>/<topic>`` or a path to Parquet messages.

Kafka addresses require Spark's Kafka connector on the classpath.
"""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft

from barotick import schemas
from barotick.sources.files import get_batch_bytes, read_folders, stream_files
from barotick.sources.journal import Journal
from barotick.sources.loads import Load

PARTITION_BITS = 16
TYPICAL_MESSAGE_BYTES = 256


def kafka_options(address: str, topic_option: str) -> dict[str, str] | None:
    """Return the connector options for a Kafka address, or None for a directory path."""
    url = urlsplit(address)
    if url.scheme != "kafka":
        return None
    return {"kafka.bootstrap.servers": url.netloc, topic_option: url.path.strip("/")}


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema, deriving the message ID from the offset and partition."""
    return records.select(
        (shiftleft("offset", PARTITION_BITS) + col("partition")).alias("message_id"),
        col("timestamp").alias("received_at"),
        col("value").cast("string").alias("payload"),
    )


def subscribe(spark: SparkSession, address: str) -> DataFrame:
    """Stream the topic from its earliest message, in micro-batches of bounded size."""
    options = kafka_options(address, "subscribe")
    if options:
        offset_options = {
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": get_batch_bytes(spark) // TYPICAL_MESSAGE_BYTES + 1,
        }
        return from_kafka(
            spark.readStream.format("kafka").options(**offset_options, **options).load()
        )
    return stream_files(spark, address, schemas.MESSAGE_SCHEMA, in_steps=True)


def read_topic(spark: SparkSession, address: str) -> DataFrame:
    """Read the topic's current messages as a batch DataFrame."""
    options = kafka_options(address, "subscribe")
    if options:
        return from_kafka(spark.read.format("kafka").options(**options).load())
    return read_folders(spark, [address], schemas.MESSAGE_SCHEMA)


def publish(messages: DataFrame, address: str, load: Load | None = None) -> None:
    """Publish messages to the topic.

    Directory writes are atomic and idempotent per ``load``. Kafka delivery is at-least-once.
    """
    options = kafka_options(address, "topic")
    if options:
        messages.select(col("payload").alias("value")).write.format("kafka").options(
            **options
        ).save()
    else:
        Journal(messages.sparkSession, address, schemas.MESSAGE_SCHEMA).append(
            messages, load
        )
