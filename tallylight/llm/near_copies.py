"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

Documents with identical shingle sets are deduplicated to one representative. A prefix filter drops representatives
that cannot match anything and determines which of the rest must be compared in the same task. A metric-space join
finds the edges between them, and the edges are resolved into connected components.
Nothing is sampled or capped: two documents share a component if and only if a path of similar pairs connects them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylight.functions.components import connected_components
from tallylight.functions.frames import symmetrize_pairs, join_aggregate
from tallylight.llm.corpus import (
    select_valid_docs,
    store,
    join_documents,
    exclude_documents,
)
from tallylight.llm.metric_join import find_spanning_edges
from tallylight.llm.neighbourhoods import compute_shingle_stats, assign_regions
from tallylight.llm.shingles import shingle_sets
from tallylight.llm.workers import map_text_in_chunks

TASK_LOAD = 1 << 18


def find_near_duplicates(
    docs: DataFrame,
    percent: int = 75,
    shingle_words: int = 5,
    task_load: int = TASK_LOAD,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) for every document. A component's ID is its smallest `doc_id`.

    Two documents match when their shingle sets have a Jaccard similarity of at least `percent`. Words are split
    on ASCII whitespace, A-Z is lowercased, and shingles are compared by 64-bit hash. `task_load` is the
    approximate number of shingles a task compares at a time and does not affect the result.

    Null, empty or wordless texts have no shingles and match nothing. Long texts are not truncated. Duplicate
    input rows produce duplicate output rows. Rows with a null `doc_id` are dropped, other columns are ignored,
    and empty input returns an empty result.
    """
    texts = select_valid_docs(docs)
    doc_stats, frequencies = compute_shingle_stats(texts, shingle_words)
    digest_groups = doc_stats.filter(F.col("n_shingles") > 0).groupBy("digest")
    digest_groups = digest_groups.agg(
        F.min("doc_id").alias("node"), F.max("doc_id").alias("last")
    ).filter("node < last")
    duplicates = store(
        join_aggregate(doc_stats, digest_groups, "digest", "inner")
        .filter("doc_id > node")
        .select("doc_id", "node")
    )

    regions = assign_regions(
        exclude_documents(texts, duplicates), frequencies, shingle_words, percent
    )
    shingles = map_text_in_chunks(
        docs.sparkSession,
        lambda chunk: shingle_sets(chunk, shingle_words),
        "array<long>",
    )
    members = join_documents(regions, texts).select(
        "doc_id", "regions", shingles.alias("shingles")
    )
    members = members.select(F.explode("regions").alias("region"), "doc_id", "shingles")
    edges = store(
        find_spanning_edges(members, percent, task_load)
        .filter("node != neighbour")
        .distinct()
    )

    labels = connected_components(symmetrize_pairs(edges, "node", "neighbour"))
    components = join_aggregate(
        labels,
        labels.groupBy("label").agg(F.min("node").alias("component_id")),
        "label",
    )
    doc_nodes = doc_stats.join(duplicates, "doc_id", "left").withColumn(
        "node", F.coalesce("node", "doc_id")
    )
    return doc_nodes.join(components, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "node").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 75, shingle_words: int = 5
) -> DataFrame:
    """Deduplicate `docs`, keeping the rows with the smallest `doc_id` in each component and all their columns."""
    components = find_near_duplicates(docs, percent, shingle_words)
    return exclude_documents(
        docs, store(components.filter("doc_id != component_id").select("doc_id"))
    )
