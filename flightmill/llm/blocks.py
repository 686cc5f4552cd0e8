"""Corpus-wide lookups over items that are too numerous to process as individual Spark rows.

Documents are hash-partitioned into blocks of bounded size. A block sends requests for its windows
or shingles to the shards that own their digests, and receives responses. All records from one
block to one shard are batched into a single message row, and a block requests each distinct digest
only once. There are as many shards as blocks, so the size of neither grows with the corpus.

Every step is a deterministic function of sorted input, so a retried task emits the same messages.
The texts are shuffled once, and all steps of a query reuse that shuffle.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType

from flightmill.functions.arithmetic import total
from flightmill.llm import arrays
from flightmill.llm.staging import stage_to_parquet
from flightmill.llm.texts import empty_if_null
from flightmill.operators.joins import broadcast_if_small

BLOCK_BYTES_SETTING = "spark.flightmill.llm.blockBytes"
DEFAULT_BLOCK_BYTES = 4 << 20
ROW_OVERHEAD_BYTES = 64
# Duplicate rows (same id and text) count as a skewed key above this fraction of the block size.
SKEW_THRESHOLD_RATIO = 0.25

MESSAGE_SCHEMA = pa.schema(
    {"to": pa.int32(), "sender": pa.int32(), "topic": pa.int8(), "payload": pa.binary()}
)
# Shards respond to this topic. Messages on any other topic are forwarded to their block unchanged.
REQUEST_TOPIC = 0


def document_identity() -> Column:
    """Return ``doc_id`` or, if it is null, a surrogate key above 2**62 hashed from the text."""
    surrogate_key = shiftrightunsigned(xxhash64(empty_if_null("text")), 2) + (1 << 62)
    return coalesce(col("doc_id").cast("long"), surrogate_key)


def pack_messages(
    sender: int, topic: int, records: np.ndarray, destination: np.ndarray | int
) -> pa.Table:
    """Batch records into one message per destination, preserving their order."""
    destinations = np.broadcast_to(destination, len(records))
    order = np.argsort(destinations, kind="stable")
    offsets = arrays.run_offsets(destinations[order])
    message_count = len(offsets) - 1
    columns = [
        destinations[order[offsets[:-1]]].astype(np.int32),
        np.full(message_count, sender, np.int32),
        np.full(message_count, topic, np.int8),
        arrays.to_binary(records.take(order), offsets),
    ]
    return pa.table(columns, schema=MESSAGE_SCHEMA)


def unpack_messages(
    inbox: pa.Table, topic: int, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the records on ``topic``, sorted by sender, and the sender of each record."""
    messages = inbox.filter(pc.equal(inbox["topic"], topic))
    messages = messages.take(pc.sort_indices(messages["sender"]))
    records, offsets = arrays.from_binary(messages["payload"], dtype)
    return records, np.repeat(messages["sender"].to_numpy(), np.diff(offsets))


@dataclass(frozen=True)
class Block:
    """The documents of one block, sorted by identity and text, and its incoming messages."""

    number: int
    shards: int
    doc_ids: pa.ChunkedArray
    identities: np.ndarray
    texts: pa.Array
    inbox: pa.Table

    def shard_of(self, digests: np.ndarray) -> np.ndarray:
        """Range-partition digests into shards; the shard index is monotonic in the digest."""
        return ((digests >> np.uint64(32)) * np.uint64(self.shards)) >> np.uint64(32)

    def ask(self, requests: np.ndarray, digests: np.ndarray) -> pa.Table:
        """Build messages that route each request to the shard that owns its digest."""
        return pack_messages(
            self.number, REQUEST_TOPIC, requests, self.shard_of(digests)
        )

    def note(self, topic: int, records: np.ndarray) -> pa.Table:
        """Build a message that passes records to this block's next step."""
        return pack_messages(self.number, topic, records, self.number)

    def received(self, topic: int, dtype: np.dtype) -> np.ndarray:
        """Return the records received on ``topic``, from shards or this block's previous step."""
        return unpack_messages(self.inbox, topic, dtype)[0]


@dataclass(frozen=True)
class PartitionedCorpus:
    """A corpus of ``doc_id`` and ``text``, partitioned into ``count`` blocks."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame) -> Self:
        """Measure and hash-partition the corpus, spreading sources and duplicates across blocks."""
        block_bytes = int(
            docs.sparkSession.conf.get(BLOCK_BYTES_SETTING, str(DEFAULT_BLOCK_BYTES))
        )
        hashed = docs.select(
            col("doc_id").cast("long").alias("doc_id"),
            document_identity().alias("identity"),
            empty_if_null("text").alias("text"),
        ).withColumn("digest", xxhash64("identity", "text"))
        key_stats = hashed.groupBy("digest").agg(
            F.count("*").alias("copies"),
            F.sum(octet_length("text").cast("long") + ROW_OVERHEAD_BYTES).alias(
                "bytes"
            ),
        )
        is_skewed = (col("copies") > 1) & (
            col("bytes") > SKEW_THRESHOLD_RATIO * block_bytes
        )
        total_bytes, skewed_key_count = key_stats.agg(
            total(col("bytes")), count_if(is_skewed)
        ).first()
        if skewed_key_count:
            hashed = _salt_skewed_keys(
                hashed, key_stats.where(is_skewed).select("digest")
            )
        block_count = max(1, math.ceil(total_bytes / block_bytes))
        rows = hashed.select(
            pmod("digest", lit(block_count)).cast("int").alias("block"),
            "doc_id",
            "identity",
            arrow_udf(_compress_texts, BinaryType())(col("text").cast("binary")).alias(
                "packed"
            ),
        )
        return cls(rows, block_count)

    def apply(
        self,
        step: Callable[[Block], pa.Table],
        responses: DataFrame | None = None,
        returns: pa.Schema = MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Run ``step`` on every block, passing in the ``responses`` to its earlier requests."""
        block_count = self.count
        by_block = self.rows.groupBy("block")
        schema = from_arrow_schema(returns)

        def process_block(docs: pa.Table, inbox: pa.Table) -> pa.Table:
            return step(_load_block(docs, inbox, block_count))

        if responses is None:
            return by_block.applyInArrow(
                lambda docs: process_block(docs, MESSAGE_SCHEMA.empty_table()), schema
            )
        return by_block.cogroup(responses.groupBy("to")).applyInArrow(
            process_block, schema
        )


def handle_requests(
    requests: DataFrame,
    dtype: np.dtype,
    handler: Callable[[int, np.ndarray, np.ndarray], pa.Table],
) -> DataFrame:
    """Call ``handler`` per shard with the shard index, its ``dtype`` requests and their senders."""

    def process_shard(inbox: pa.Table) -> pa.Table:
        forwarded = inbox.filter(pc.not_equal(inbox["topic"], REQUEST_TOPIC)).cast(
            MESSAGE_SCHEMA
        )
        responses = handler(
            inbox["to"][0].as_py(), *unpack_messages(inbox, REQUEST_TOPIC, dtype)
        )
        return pa.concat_tables([forwarded, responses])

    return requests.groupBy("to").applyInArrow(
        process_shard, from_arrow_schema(MESSAGE_SCHEMA)
    )


def _salt_skewed_keys(df: DataFrame, skewed_keys: DataFrame) -> DataFrame:
    """Return ``df`` with a uniquely salted ``digest`` for every row matching ``skewed_keys``.

    Duplicate rows differ only by position, which is nondeterministic. The salted rows are staged
    to Parquet so that a task retry cannot change their digests.
    """
    skewed_keys = broadcast_if_small(stage_to_parquet(skewed_keys, "crowds"))
    salted_digest = xxhash64("digest", monotonically_increasing_id())
    salted = df.join(skewed_keys, "digest", "left_semi").withColumn(
        "digest", salted_digest
    )
    return df.join(skewed_keys, "digest", "left_anti").unionByName(
        stage_to_parquet(salted, "copies")
    )


def _compress_texts(texts: pa.Array) -> pa.Array:
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array([compress(text.as_buffer()) for text in texts], pa.binary())


def _load_block(docs: pa.Table, inbox: pa.Table, shard_count: int) -> Block:
    docs = docs.take(
        pc.sort_indices(docs, [("identity", "ascending"), ("packed", "ascending")])
    )
    decompress = zstandard.ZstdDecompressor().decompress
    texts = pa.array(map(decompress, docs["packed"].to_pylist()), pa.large_binary())
    return Block(
        number=docs["block"][0].as_py(),
        shards=shard_count,
        doc_ids=docs["doc_id"],
        identities=docs["identity"].to_numpy(),
        texts=texts.view(pa.large_string()),
        inbox=inbox,
    )
