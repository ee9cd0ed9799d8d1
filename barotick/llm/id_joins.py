"""Join documents to annotations on a subset of them, without shuffling the text of every unmatched document.

A Bloom filter of the ids takes at most two bytes per id, so it can be broadcast even when the annotations are far
too large.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    explode,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from barotick.operators.joins import (
    FIELD_BYTES,
    ROW_BYTES,
    MaterializedLookup,
    get_broadcast_threshold,
)
from barotick.sources.scratch import materialize

BITS_PER_ID = 16
NUM_BLOOM_HASHES = 3
# Number of bits in a Spark bitmap, and its size in bytes as a broadcast row.
PAGE_BITS = 32_768
PAGE_BYTES = PAGE_BITS // 8 + ROW_BYTES + 2 * FIELD_BYTES


def join_by_id(
    documents: DataFrame, annotations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on ``doc_id``. The result does not depend on the join strategy.

    Annotations within the broadcast threshold are broadcast. Otherwise, a Bloom filter that fits the threshold is
    broadcast and only documents that pass it are shuffled. If most documents would pass, the filter is skipped and
    all of them are shuffled.
    """
    lookup = MaterializedLookup(annotations)
    pages = (
        0
        if lookup.fits_broadcast
        else _count_bloom_pages(
            lookup.rows.count(), get_broadcast_threshold(annotations.sparkSession)
        )
    )
    if not pages:
        return lookup.join(documents, ["doc_id"], how)
    candidates, unmatched = split_by_bloom_filter(documents, lookup.rows, pages)
    joined = lookup.join(candidates, ["doc_id"], how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "anti")
        else joined
    )


def split_by_bloom_filter(
    documents: DataFrame, ids: DataFrame, pages: int
) -> tuple[DataFrame, DataFrame]:
    """Split documents into possible matches for ``ids`` and definite non-matches, without shuffling either subset."""
    page = _draw(0, pages)
    bit_positions = [_draw(probe + 1, PAGE_BITS) for probe in range(NUM_BLOOM_HASHES)]
    bits = ids.select(
        page.alias("_page"), explode(array(*bit_positions)).alias("place")
    )
    bitmaps = materialize(
        bits.groupBy("_page").agg(bitmap_construct_agg("place").alias("_bitmap"))
    )
    with_bitmaps = documents.join(broadcast(bitmaps), page == col("_page"), "left")
    might_match = reduce(operator.and_, map(_is_bit_set, bit_positions)).eqNullSafe(
        True
    )
    return with_bitmaps.where(might_match).drop(*bitmaps.columns), with_bitmaps.where(
        ~might_match
    ).drop(*bitmaps.columns)


def _count_bloom_pages(num_ids: int, limit: int) -> int:
    """Return the page count for a Bloom filter within ``limit`` bytes, or 0 if it would be too saturated to help."""
    pages = min(math.ceil(num_ids * BITS_PER_ID / PAGE_BITS), limit // PAGE_BYTES)
    return pages if pages * PAGE_BITS >= 2 * num_ids else 0


def _draw(seed: int, num_buckets: int) -> Column:
    """Hash ``doc_id`` into ``[0, num_buckets)``, independently for each seed and consistently across integer types."""
    return pmod(xxhash64(col("doc_id").cast("long"), lit(seed)), num_buckets)


def _is_bit_set(place: Column) -> Column:
    byte = substring("_bitmap", shiftright(place, 3).cast("int") + 1, 1)
    return getbit(conv(F.hex(byte), 16, 10).cast("int"), (place % 8).cast("int")) == 1
