"""Group exact and near-duplicate documents, and keep one document per group."""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from barotick.llm.batches import map_batches
from barotick.llm.chosen_path import (
    ChosenPathSearch,
    compute_minhashes,
    compute_sketches,
)
from barotick.llm.components import connected_components
from barotick.llm.corpus import select_id_and_text, deduplicate_by_key, exclude_ids
from barotick.llm.id_joins import join_by_id
from barotick.llm.set_links import (
    BLOCK_DOCUMENTS,
    SimilarityLinker,
    find_isolated_members,
)
from barotick.llm.shingles import JaccardSimilarity
from barotick.operators.joins import size_aware_join
from barotick.session import ensure_min_partitions
from barotick.sources.files import read_folders
from barotick.sources.scratch import materialize, scratch_folder, temporary_scratch

# MinHash scans each batch once per permutation, which is fastest when the batch fits in the CPU cache.
SIGNATURE_BATCH_BYTES = 512 * 1024
_SIGNATURE_SCHEMA = (
    "doc_id long, n_shingles long, set_key binary, tokens binary, sketch binary"
)


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    search: ChosenPathSearch | None = None,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept`` for each document.

    Documents with identical shingle sets are represented by the smallest id, so exact duplicates add no search cost.
    Chosen Path search generates candidate groups from the representatives, and each edge is verified on the full sets.

    Null or blank texts have no shingles and never match. Long texts are not truncated. Rows that share an id are
    deduplicated by keeping the greatest text. Rows with a null id get a null component and are kept. Columns other
    than ``doc_id`` and ``text`` are ignored, and empty input produces an empty result.
    """
    search = search or ChosenPathSearch(similarity.threshold)
    texts = deduplicate_by_key(select_id_and_text(documents))
    signatures = _build_signatures(texts, similarity)
    leaf_groups, dense_groups = search.search(
        signatures.where("doc_id = representative AND n_shingles > 0")
    )

    candidates = leaf_groups.withColumn("is_dense", lit(False)).union(
        dense_groups.withColumn("is_dense", lit(True))
    )
    candidates = materialize(
        candidates.distinct().join(signatures.select("doc_id", "n_shingles"), "doc_id")
    )
    # Later steps need only the candidates' texts, so this is the last scan of the corpus.
    candidate_ids = candidates.groupBy("doc_id").agg(
        bool_or("is_dense").alias("is_dense")
    )
    texts = materialize(join_by_id(texts, candidate_ids))
    isolated_members = find_isolated_members(
        texts.where("is_dense"), candidates.where("is_dense"), similarity
    )
    pruned_candidates = candidates.join(
        isolated_members.withColumn("is_dense", lit(True)),
        ["group", "doc_id", "is_dense"],
        "anti",
    )
    linker = SimilarityLinker(texts.drop("is_dense"), similarity, block_documents)
    edges = linker.confirm(
        _merge_overlapping_groups(pruned_candidates.drop("is_dense"))
    )

    components = connected_components(edges).withColumnRenamed(
        "doc_id", "representative"
    )
    component_id = coalesce("component_id", "representative")
    with_components = size_aware_join(
        signatures.drop("set_key", "tokens", "sketch"),
        components,
        ["representative"],
        "left",
    )
    return with_components.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep one row for the smallest id in each group from ``find_near_duplicate_groups``, preserving all columns."""
    duplicate_ids = (
        find_near_duplicate_groups(documents, similarity)
        .where(~col("kept"))
        .select("doc_id")
    )
    return exclude_ids(deduplicate_by_key(documents), duplicate_ids)


def _build_signatures(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Materialize each document's signature and representative, then clean up the intermediate signature table."""
    spark = texts.sparkSession
    folder = scratch_folder(spark, "signatures")
    with temporary_scratch(spark):
        signatures = materialize(
            map_batches(
                ensure_min_partitions(texts),
                partial(_compute_batch_signatures, similarity),
                _SIGNATURE_SCHEMA,
                limit=SIGNATURE_BATCH_BYTES,
            )
        )
        with_representatives = _with_representatives(signatures)
        with_representatives.write.parquet(folder)
    return read_folders(spark, [folder], with_representatives.schema)


def _compute_batch_signatures(
    similarity: JaccardSimilarity, batch: pa.RecordBatch
) -> tuple:
    shingles, sizes = similarity.sets(batch["text"])
    minhashes = compute_minhashes(shingles, sizes)
    set_keys = [
        xxhash.xxh3_128_digest(doc_shingles) if len(doc_shingles) else None
        for doc_shingles in np.split(shingles, np.cumsum(sizes)[:-1])
    ]
    return (
        batch["doc_id"],
        sizes,
        set_keys,
        list(map(bytes, minhashes)),
        list(map(bytes, compute_sketches(minhashes))),
    )


def _with_representatives(signatures: DataFrame) -> DataFrame:
    """Add ``representative``, the smallest ``doc_id`` among documents with the same shingle set."""
    representatives = signatures.groupBy("set_key").agg(
        F.min("doc_id").alias("representative"), count("doc_id").alias("copies")
    )
    joined = size_aware_join(
        signatures,
        representatives.where(col("copies") > 1).drop("copies"),
        ["set_key"],
        "left",
    )
    has_id = col("doc_id").isNotNull()
    return joined.withColumn(
        "representative", when(has_id, coalesce("representative", "doc_id"))
    )


def _merge_overlapping_groups(members: DataFrame) -> DataFrame:
    """Merge each group into the lowest-id group that contains its smallest ``doc_id``.

    Different trees often find the same cluster. This is a single merge step rather than a transitive closure, so
    false positives cannot chain into one giant group.
    """
    members = materialize(members.distinct())
    merge_targets = (
        members.where(col("group") < col("doc_id"))
        .groupBy("doc_id")
        .agg(F.min("group"))
        .toDF("group", "home")
    )
    with_targets = size_aware_join(members, merge_targets, ["group"], "left")
    return with_targets.select(
        coalesce("home", "group").alias("group"), "doc_id", "n_shingles"
    ).distinct()
