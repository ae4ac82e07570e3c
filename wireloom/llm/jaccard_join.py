"""Exact Jaccard self-join on word shingles, using PartEnum signatures to generate candidates.

1. Documents with identical sets are deduplicated, with the smallest id as their representative.
2. Documents that share a signature form a bucket, keyed by its smallest id. Buckets with the same
   key are merged, so near-duplicates are compared a few times instead of once per shared signature.
3. Boilerplate and large duplicate clusters turn some signatures into hot keys. Their documents are
   bucketed by their rarest shingles instead (prefix filtering), with no loss of recall.
4. The sets in each bucket are compared exactly, in tiles of bounded size.

A document's set is its distinct shingles, as 64-bit hashes, after lower-casing A-Z and splitting on
ASCII whitespace. A text shorter than a shingle yields one shingle. A null or wordless text has an
empty set and matches nothing. Rows with a null ``doc_id`` are dropped, rows that share a ``doc_id``
form one node with the union of their edges, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wireloom.llm import batches, partenum
from wireloom.llm.batches import RaggedArray
from wireloom.llm.components import (
    connected_components,
    find_unresolved_members,
    with_component,
)
from wireloom.llm.storage import store
from wireloom.operators.joins import lookup_join

# Tuning parameters that bound the work per task. They do not affect the result.
CROWD = 32
CROWD_SAMPLE = 0.01
BLOCK_DOCUMENTS = 1000
SHINGLES_PER_BLOCK = 1_000_000


def _compute_fingerprints(ids: np.ndarray, sets: RaggedArray) -> dict:
    halves = {
        "low": np.zeros(len(ids), np.uint64),
        "high": np.zeros(len(ids), np.uint64),
    }
    np.add.at(halves["low"], batches.parent_indices(sets.sizes), sets.values)
    np.add.at(
        halves["high"],
        batches.parent_indices(sets.sizes),
        batches.splitmix64(sets.values),
    )
    return {"doc_id": ids, "n_shingles": sets.sizes} | {
        k: v.view(int) for k, v in halves.items()
    }


def _hash_to_block(blocks: Column | str, seed: Column | int = 0) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "bucket", "node"), blocks)


@dataclass(frozen=True)
class _SignatureGenerator:
    """Generates signatures for shingles of ``width`` words and a Jaccard threshold in percent."""

    width: int
    percent: int

    def map_sets(
        self,
        texts: DataFrame,
        to_columns: Callable[[np.ndarray, RaggedArray], dict],
        schema: str,
    ) -> DataFrame:
        width = self.width

        def map_batches(
            record_batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in record_batches:
                for chunk in batches.iter_chunk_slices(batch["text"]):
                    words = batches.hash_words(pc.ascii_lower(batch["text"][chunk]))
                    sets = batches.distinct(batches.hash_shingles(words, width))
                    yield pa.record_batch(
                        to_columns(batch["doc_id"][chunk].to_numpy(), sets)
                    )

        return texts.mapInArrow(map_batches, schema)

    def _large_crowds(self, texts: DataFrame) -> DataFrame:
        """Return each ``signature`` that is hot in a sample, and therefore in the full corpus."""
        percent = self.percent
        sampled = self.map_sets(
            texts.sample(CROWD_SAMPLE, seed=0),
            lambda _, sets: {
                "signature": partenum.compute_signatures(sets, percent)[1]
            },
            "signature bigint",
        )
        return store(
            sampled.groupBy("signature").count().filter(F.col("count") > CROWD)
        )

    def salted_signatures(self, texts: DataFrame) -> DataFrame:
        """Return each ``signature`` per ``doc_id``, salting hot keys and flagging them ``crowded``.

        Hot keys are detected within each batch, and a sample catches those spread over many
        batches. After salting, no signature has much more than ``CROWD / CROWD_SAMPLE`` documents,
        regardless of corpus size.
        """
        percent, cutoff = self.percent, CROWD

        def compute_salted_signatures(ids: np.ndarray, sets: RaggedArray) -> dict:
            doc_idx, signatures = partenum.compute_signatures(sets, percent)
            ordered = np.sort(signatures)
            hot_keys = np.unique(
                ordered[cutoff:][ordered[cutoff:] == ordered[:-cutoff]]
            )
            is_hot = np.isin(signatures, hot_keys)
            # Leave one row per hot key unsalted so that its flag reaches rows from other batches.
            hot_idx = np.flatnonzero(is_hot)
            salt_idx = np.delete(
                hot_idx, np.unique(signatures[hot_idx], return_index=True)[1]
            )
            signatures[salt_idx] ^= batches.splitmix64(ids[doc_idx[salt_idx]]).view(
                np.int64
            )
            return {"signature": signatures, "doc_id": ids[doc_idx], "crowded": is_hot}

        signatures_df = self.map_sets(
            texts,
            compute_salted_signatures,
            "signature bigint, doc_id bigint, crowded boolean",
        )
        return lookup_join(
            signatures_df, self._large_crowds(texts), ["signature"], "left"
        ).selectExpr(
            "if(count IS NULL, signature, xxhash64(signature, doc_id)) AS signature",
            "doc_id",
            "crowded OR count IS NOT NULL AS crowded",
        )

    def buckets(self, texts: DataFrame) -> DataFrame:
        """Return the ``bucket`` of each shared signature per ``doc_id``, or null for hot keys."""
        signature_stats = self.salted_signatures(texts).selectExpr(
            "doc_id",
            "min(doc_id) OVER (PARTITION BY signature) AS first",
            f"sum(if(crowded, {CROWD + 1}, 1)) OVER (PARTITION BY signature) AS holders",
        )
        bucket_expr = f"if(holders > {CROWD}, NULL, first) AS bucket"
        return (
            signature_stats.filter("holders > 1")
            .selectExpr("doc_id", bucket_expr)
            .distinct()
        )


class _JaccardJoin:
    """Materialized intermediate results shared by the pair and group outputs."""

    def __init__(self, documents: DataFrame, width: int, percent: int) -> None:
        if width < 1 or not 0 < percent <= 100:
            raise ValueError(
                "Shingles need a word, and the similarity is 1 to 100 percent."
            )
        self.signer = _SignatureGenerator(width, percent)
        self.percent = percent
        texts = documents.selectExpr("bigint(doc_id)", "string(text)").filter(
            "doc_id IS NOT NULL"
        )
        self.membership = self._collapse_copies(texts)

        duplicate_ids = self.membership.filter("doc_id != representative").select(
            "doc_id"
        )
        representative_ids = self.membership.selectExpr("representative AS doc_id")
        redundant_ids = store(duplicate_ids.subtract(representative_ids))
        doc_buckets = store(
            lookup_join(
                self.signer.buckets(texts), redundant_ids, ["doc_id"], "left_anti"
            )
        )
        candidate_texts = lookup_join(
            texts, doc_buckets.select("doc_id").distinct(), ["doc_id"], "left_semi"
        )
        sets = self.signer.map_sets(
            candidate_texts,
            lambda ids, sets: {
                "node": ids,
                "size": sets.sizes,
                "shingles": sets.to_arrow(),
            },
            "node bigint, size bigint, shingles array<bigint>",
        )
        self.sets = store(sets.distinct())

        members = doc_buckets.selectExpr("bucket", "doc_id AS node")
        hot_key_nodes = members.filter("bucket IS NULL").select("node")
        members = members.filter("bucket IS NOT NULL").union(
            self._by_rarest_shingles(hot_key_nodes)
        )
        self.members = self._weigh(members.distinct())

    def _collapse_copies(self, texts: DataFrame) -> DataFrame:
        key_columns = ["n_shingles", "low", "high"]
        schema = "doc_id bigint, n_shingles bigint, low bigint, high bigint"
        fingerprints = store(self.signer.map_sets(texts, _compute_fingerprints, schema))
        duplicate_groups = (
            fingerprints.filter("n_shingles > 0")
            .groupBy(*key_columns)
            .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
            .filter("first != last")
        )
        return store(
            lookup_join(
                fingerprints, store(duplicate_groups), key_columns, "left"
            ).selectExpr(
                "doc_id", "n_shingles", "coalesce(first, doc_id) AS representative"
            )
        )

    def _by_rarest_shingles(self, nodes: DataFrame) -> DataFrame:
        """Bucket each set by its rarest shingles, using one more than a similar set can lack."""
        shingles = lookup_join(self.sets, nodes, ["node"], "left_semi")
        shingles = shingles.withColumn("version", F.xxhash64("shingles")).selectExpr(
            "node", "version", "size", "explode(shingles) AS shingle"
        )
        frequencies = store(shingles.groupBy("shingle").count().filter("count > 1"))
        # Rank by descending frequency so that shingles unique to one set can be omitted.
        ranked = lookup_join(shingles, frequencies, ["shingle"]).selectExpr(
            "*",
            "row_number() OVER (PARTITION BY node, version ORDER BY count DESC, shingle) AS n",
        )
        prefixes = store(
            ranked.filter(f"100 * n >= {self.percent} * size").select("shingle", "node")
        )
        bucket_ids = prefixes.groupBy("shingle").agg(F.min("node").alias("bucket"))
        return lookup_join(prefixes, store(bucket_ids), ["shingle"]).select(
            "bucket", "node"
        )

    def _weigh(self, members: DataFrame) -> DataFrame:
        """Add each member's ``share`` of a block and the number of ``blocks`` its bucket needs."""
        share = F.greatest(
            F.lit(1 / BLOCK_DOCUMENTS), F.col("size") / SHINGLES_PER_BLOCK
        )
        node_shares = self.sets.groupBy("node").agg(F.sum(share).alias("share"))
        weighted_members = store(members.join(node_shares, "node"))
        bucket_sizes = (
            weighted_members.groupBy("bucket")
            .agg(F.ceil(F.sum("share")).alias("blocks"), F.count("*").alias("members"))
            .filter("members > 1")
        )
        return store(
            lookup_join(
                weighted_members, store(bucket_sizes.drop("members")), ["bucket"]
            )
        )

    def compare(self, tiled_members: DataFrame, spanning: bool) -> DataFrame:
        """Return the edges in each ``bucket`` and ``tile``, or a ``spanning`` forest of them."""
        percent = self.percent

        def find_tile_edges(tile: pa.Table) -> pa.Table:
            shingles = tile["shingles"].combine_chunks()
            nodes = tile["node"].to_numpy()
            sets = RaggedArray(shingles.flatten().to_numpy(), tile["size"].to_numpy())
            left, right, similarity = partenum.find_similar_sets(sets, percent)
            if spanning:
                left, right = partenum.spanning_forest(left, right, len(nodes))
                similarity = pa.nulls(len(left), pa.float64())
            src, dst = np.sort([nodes[left], nodes[right]], axis=0)
            return pa.table({"src": src, "dst": dst, "similarity": similarity})

        node_tiles = tiled_members.groupBy("node").agg(
            F.expr("collect_list(struct(bucket, tile)) AS tiles")
        )
        return (
            lookup_join(self.sets, store(node_tiles), ["node"])
            .selectExpr("inline(tiles)", "node", "size", "shingles")
            .groupBy("bucket", "tile")
            .applyInArrow(find_tile_edges, "src bigint, dst bigint, similarity double")
        )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles so that each ``is_outsider`` member is compared with the rest of its bucket."""
    block_counts = members.groupBy("bucket").agg(
        F.expr("ceil(sum(if(is_outsider, share, 0))) AS outer"),
        F.expr("ceil(sum(if(is_outsider, 0, share))) AS inner"),
    )
    block = F.when(F.col("is_outsider"), _hash_to_block("outer"))
    return (
        lookup_join(members, store(block_counts), ["bucket"])
        .withColumn("block", block.otherwise(F.col("outer") + _hash_to_block("inner")))
        .selectExpr(
            "*", "explode(sequence(0, outer + if(is_outsider, inner, 0) - 1)) AS other"
        )
        .filter("other != block OR outer + inner = 1")
        .withColumn(
            "tile",
            F.expr("least(block, other) * (outer + inner) + greatest(block, other)"),
        )
    )


def find_similar_pairs(
    documents: DataFrame, width: int = 5, percent: int = 75
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and each document's representative.

    The first DataFrame holds edges between representatives: ``src``, ``dst`` and a Jaccard
    ``similarity`` of at least ``percent``. The second maps each ``doc_id`` to its
    ``representative``. A near-duplicate cluster produces a quadratic number of edges, which
    ``find_near_duplicate_groups`` avoids.
    """
    join = _JaccardJoin(documents, width, percent)
    edges = join.compare(
        _assign_tiles(join.members.withColumn("is_outsider", F.lit(True))), False
    )
    return edges.filter("src != dst").distinct(), join.membership


def find_near_duplicate_groups(
    documents: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` per row.

    ``component_id`` is the smallest id reachable through edges with a Jaccard similarity of at
    least ``percent``. Empty input gives an empty result; see the module docstring for other
    special cases.

    A bucket larger than one block is randomly partitioned into blocks twice, which connects a
    near-duplicate cluster in linear time. Only members outside the bucket's largest component are
    then compared with all the others.
    """
    join = _JaccardJoin(documents, width, percent)
    replicated = join.members.selectExpr(
        "*", "explode(sequence(0, int(blocks > 1))) AS deal"
    )
    tiled_members = replicated.withColumn(
        "tile", 2 * _hash_to_block("blocks", F.col("deal")) + F.col("deal")
    )
    duplicate_edges = join.membership.selectExpr(
        "doc_id AS src", "representative AS dst"
    )
    components = connected_components(
        join.compare(tiled_members, True).drop("similarity").union(duplicate_edges)
    )

    oversized = join.members.filter("blocks > 1")
    if not oversized.isEmpty():
        tiled_members = _assign_tiles(find_unresolved_members(oversized, components))
        components = connected_components(join.compare(tiled_members, True), components)
    shingle_counts = join.membership.drop("representative")
    return with_component(shingle_counts, "doc_id", components, "component_id")
