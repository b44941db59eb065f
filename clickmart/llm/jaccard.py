"""Exact Jaccard similarity self-join on word shingles, using prefix filtering with multiple global orderings.

Under any global shingle ordering, two similar sets must overlap in their first few shingles, their *prefixes*.
Candidate pairs are generated from the posting lists of prefix shingles under a rarest-first ordering, pruned unless
their prefixes also overlap under every other ordering, and then verified on the full sets (Rong et al., 2013).

Identical texts are deduplicated before the join. Shingles are compared by 64-bit hash, with a collision probability
of about 1e-13 per pair of texts. Null texts and texts without words have an empty shingle set and match nothing.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    array_sort,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    first,
    floor,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from clickmart.llm.arrays import build_list_array, lengths_to_offsets
from clickmart.llm.batches import unused_name, whole_text, with_arrow_columns
from clickmart.llm.shingles import compute_shingle_sets
from clickmart.llm.tables import broadcast_if_small, deterministic_uniform
from clickmart.operators.components import connected_components
from clickmart.operators.joins import lookup_join
from clickmart.session import materialize, unless_set
from clickmart.sources.folders import Scratch

# Screening sample size, as a multiple of the number of unshared shingles a text can have and still match.
_SCREEN_FACTOR = Fraction(3, 2)

# Factor by which the number of pivots per posting list grows each round.
_PIVOT_GROWTH = 64

# Every step is materialized, so its shuffle files can be deleted without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings. Two texts match if their shingle sets have a Jaccard similarity of at least `threshold`."""

    shingle_words: int = 5
    threshold: float = 0.8
    order_cnt: int = 3

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1 or self.order_cnt < 2:
            raise ValueError(
                "Give a threshold above 0 and up to 1, at least one word and at least two orders."
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold as an exact fraction, to avoid rounding errors for pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator()

    def slack(self, size: Column) -> Column:
        """Return the maximum number of a set's shingles that can be missing from a matching set."""
        numerator, denominator = self.fraction.as_integer_ratio()
        return call_function("div", size * (denominator - numerator), lit(denominator))

    def is_reached(self, overlap: Column, size_sum: Column) -> Column:
        numerator, denominator = self.fraction.as_integer_ratio()
        return (
            overlap.cast("bigint") * (numerator + denominator) >= size_sum * numerator
        )


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the lowest id in its connected component.

    `representative_id` is the lowest id with identical text, and identifies the row in `find_similar_pairs`.
    Duplicate rows and ids are preserved. A text with a null id matches normally, but never supplies the component id.
    """
    with _open_prefix_join(docs, similarity, text) as prefix_join:
        members = lookup_join(
            prefix_join.rows.drop("text"), prefix_join.classes(), "digest"
        )
        component_id = when(col("size") > 0, col("leader.first_id")).otherwise(
            col("doc_id")
        )
        members = members.select("doc_id", "size", component_id, "first_id")
        return materialize(
            members.toDF("doc_id", "n_shingles", "component_id", "representative_id")
        )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
) -> DataFrame:
    """Return all matching pairs of distinct texts: representative ids `doc_id` <= `other_id`, `n_shared` and `n_union`.

    The pair count is quadratic in the size of a near-duplicate group. `cluster_near_duplicates` avoids enumerating them.
    """
    with _open_prefix_join(docs, similarity, text) as prefix_join:
        pairs = _join_pair_columns(
            prefix_join.links(prefix_join.entries.withColumn("is_pivot", lit(True))),
            prefix_join.texts,
            "first_id",
        )
        ids = array_sort(array("first_id_a", "first_id_b"))
        return materialize(
            pairs.select(
                ids[0].alias("doc_id"), ids[1].alias("other_id"), "n_shared", "n_union"
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
) -> DataFrame:
    """Deduplicate each connected component to a single row with the lowest `doc_id`. Rows without words are all kept."""
    with _open_prefix_join(docs, similarity, text) as prefix_join:
        clusters = prefix_join.classes()
        is_leader = col("digest") == col("leader.digest")
        duplicates = clusters.where(
            (col("size") > 0) & (~is_leader | (col("row_cnt") > 1))
        )
        digest_col, first_id_col, keep_col = map(
            unused_name, ("digest", "first_id", "stays")
        )
        duplicates = materialize(
            duplicates.select("digest", "first_id", is_leader).toDF(
                digest_col, first_id_col, keep_col
            )
        )

    flagged_docs = lookup_join(
        docs.withColumn(digest_col, _digest(text)),
        broadcast_if_small(duplicates),
        digest_col,
        "left",
    )
    leaders = flagged_docs.where(
        col(keep_col) & col("doc_id").eqNullSafe(col(first_id_col))
    ).dropDuplicates([digest_col])
    return (
        flagged_docs.where(col(keep_col).isNull())
        .union(leaders)
        .drop(digest_col, first_id_col, keep_col)
    )


@contextmanager
def _open_prefix_join(
    docs: DataFrame, similarity: SimilarityConfig, text: str
) -> Iterator["_PrefixJoin"]:
    with Scratch(docs.sparkSession) as scratch, unless_set(
        docs.sparkSession, _SHUFFLE_CLEANUP_CONF
    ):
        yield _PrefixJoin(docs, similarity, text, scratch)


class _PrefixJoin:
    """Intermediate DataFrames for one prefix-filtered self-join.

    `texts` assigns an id to each distinct text. `profiles` holds the shingles and prefixes of texts that may match.
    `entries` is the inverted index, with one row per text and prefix `shingle` under the first ordering. Its `rest`
    column counts the text's shingles from that position onward.
    """

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig, text: str, scratch: Scratch
    ):
        self._similarity = similarity
        self._stage = scratch.stage
        self.rows = docs.select("doc_id", whole_text(text).alias("text")).withColumn(
            "digest", _digest("text")
        )
        self.texts = self._stage(self._distinct_texts())
        self.profiles = self._stage(
            self._profiles(self._stage(self._sets(self._stage(self._screened()))))
        )
        self.entries = self.profiles.select(
            "*", posexplode("prefix").alias("place", "shingle")
        ).select(
            "shingle",
            "text_no",
            "size",
            (col("size") - col("own_cnt") - col("place")).alias("rest"),
            (col("own_cnt") / col("size")).alias("oddity"),
            col("text_no").alias("component"),
        )

    def classes(self) -> DataFrame:
        """Return each distinct text with its component's `leader`, the member with the lowest (`first_id`, `digest`)."""
        texts = self.texts.drop("shingles")
        labels = self._components().withColumnRenamed("node", "text_no")
        leader_key = struct(
            col("first_id").isNull().alias("is_nameless"), "first_id", "digest"
        )
        leaders = (
            texts.join(labels, "text_no")
            .groupBy("component")
            .agg(F.min(leader_key).alias("leader"))
        )
        with_leaders = texts.join(
            lookup_join(labels, leaders, "component"), "text_no", "left"
        )
        return with_leaders.select(
            "digest",
            "first_id",
            "row_cnt",
            "size",
            coalesce("leader", leader_key).alias("leader"),
        )

    def links(self, entries: DataFrame) -> DataFrame:
        """Return matches between each entry `a` and the pivots `b` in its posting list that are in another component."""
        meets_threshold = self._similarity.is_reached
        size_sum = col("size_a") + col("size_b")
        names = ("size", "rest", "component", "is_pivot")
        candidates = (
            lookup_join(
                _rename_for_side(entries, "a", names),
                _rename_for_side(entries.where("is_pivot"), "b", names),
                "shingle",
            )
            .where("component_a != component_b AND (a > b OR NOT is_pivot_a)")
            .where(
                meets_threshold(least("rest_a", "rest_b"), size_sum)
            )  # Positional filter: a match passes at its first shared shingle
            .select("a", "b")
            .distinct()
        )
        prefix_overlaps = zip_with(
            "other_prefixes_a",
            "other_prefixes_b",
            lambda a, b: F.size(array_intersect(a, b)),
        )
        filtered_candidates = _join_pair_columns(
            candidates, self.profiles, "other_prefixes"
        ).where(array_min(prefix_overlaps) > 0)
        shared_cnt = F.size(array_intersect("shared_a", "shared_b")).cast("bigint")
        return (
            _join_pair_columns(
                filtered_candidates.select("a", "b"), self.profiles, "size", "shared"
            )
            .where(meets_threshold(shared_cnt, size_sum))
            .select(
                "a",
                "b",
                shared_cnt.alias("n_shared"),
                (size_sum - shared_cnt).alias("n_union"),
            )
        )

    def _with_shingles(self, df: DataFrame, sample_fraction: Fraction) -> DataFrame:
        """Replace `text` with its shingle set's `size` and the `shingles` in the lowest `sample_fraction` of the hash range."""
        shingle_words = self._similarity.shingle_words
        max_hash = np.uint64(int(min(sample_fraction, 1) * (2**64 - 1)))

        def sample_shingles(texts: pa.Array) -> tuple:
            shingles, offsets = compute_shingle_sets(texts, shingle_words)
            is_sampled = shingles <= max_hash
            return np.diff(offsets), build_list_array(
                shingles[is_sampled].view(np.int64),
                lengths_to_offsets(is_sampled)[offsets],
            )

        return with_arrow_columns(
            df, [col("text")], sample_shingles, "size bigint, shingles array<bigint>"
        ).drop("text")

    def _distinct_texts(self) -> DataFrame:
        first_value_aggs = [first(name).alias(name) for name in ("size", "shingles")]
        return (
            self._with_shingles(
                self.rows, _SCREEN_FACTOR * (1 - self._similarity.fraction)
            )
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("first_id"),
                F.count("*").alias("row_cnt"),
                *first_value_aggs,
            )
            .withColumn("text_no", monotonically_increasing_id())
        )

    def _screened(self) -> DataFrame:
        """Return the texts that may have a match. Most are pruned because too many of their sampled shingles are unique."""
        unique_cnts = (
            self.texts.select("text_no", explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(F.count("*").alias("text_cnt"), F.max("text_no").alias("text_no"))
            .where(col("text_cnt") == 1)
            .groupBy("text_no")
            .agg(F.count("*").alias("own_cnt"))
        )
        may_match = (col("size") > 0) & (
            zeroifnull("own_cnt") <= self._similarity.slack(col("size"))
        )
        return (
            self.texts.join(unique_cnts, "text_no", "left")
            .where(may_match)
            .select("digest", "first_id", "text_no")
        )

    def _sets(self, screened: DataFrame) -> DataFrame:
        representatives = lookup_join(
            self.rows, broadcast_if_small(screened), "digest"
        ).where("doc_id <=> first_id")
        return self._with_shingles(
            representatives.select("text_no", "text").dropDuplicates(["text_no"]),
            Fraction(1),
        )

    def _profiles(self, shingle_sets: DataFrame) -> DataFrame:
        """Return each text's `shared` shingles, its `prefix` under the first ordering and its `other_prefixes`.

        The first ordering sorts by exact document frequency. The others use increasingly wide frequency bands, each
        breaking ties with a different hash. Shingles unique to one text always sort first, so only their count is kept.
        """
        postings = shingle_sets.select(
            "text_no", "size", explode("shingles").alias("shingle")
        )
        frequencies = self._stage(
            postings.groupBy("shingle").count().where(col("count") > 1)
        )
        prefix_length = self._similarity.slack(col("size")) + 1 - col("own_cnt")

        def take_prefix(sort_keys: Column) -> Column:
            return F.slice(
                sort_array(sort_keys)["shingle"], 1, prefix_length.cast("int")
            )

        def build_banded_keys(order_idx: int) -> Column:
            def sort_key(entry: Column) -> Column:
                band = floor(log2(entry["count"]) / order_idx)
                return struct(
                    band,
                    xxhash64(lit(order_idx), entry["shingle"]),
                    entry["shingle"].alias("shingle"),
                )

            return transform("counted", sort_key)

        return (
            postings.join(frequencies, "shingle")
            .groupBy("text_no", "size")
            .agg(
                collect_list(struct("count", "shingle")).alias("counted")
            )  # Bounded by one text's shingle set
            .withColumn("own_cnt", col("size") - F.size("counted"))
            .where(prefix_length > 0)
            .select(
                "text_no",
                "size",
                "own_cnt",
                col("counted.shingle").alias("shared"),
                take_prefix(col("counted")).alias("prefix"),
                array(
                    *[
                        take_prefix(build_banded_keys(i))
                        for i in range(1, self._similarity.order_cnt)
                    ]
                ).alias("other_prefixes"),
            )
        )

    def _components(self) -> DataFrame:
        """Compute the connected components of the similarity graph, skipping pairs already known to be connected.

        Each round compares a few pivots with the rest of their posting list, then removes them from it. The first pivot
        is the text with the lowest ratio of unique shingles, which connects many near duplicates at once. Later pivots
        are sampled from outside the list's largest component, until no such entries remain.
        """
        initial_pivots = self.entries.groupBy("shingle").agg(
            F.min(struct("oddity", "text_no"))["text_no"].alias("typical")
        )
        entries = lookup_join(self.entries, initial_pivots, "shingle").withColumn(
            "is_pivot", expr("text_no = typical")
        )
        entries = self._stage(entries.drop("oddity", "typical"))
        edges = self._stage(self.links(entries).select("a", "b"))
        labels = connected_components(edges)

        for round_no in count(1):
            pivot_cnt = _PIVOT_GROWTH**round_no
            is_sampled = (
                deterministic_uniform(round_no, "text_no") * col("outsider_cnt")
                < pivot_cnt
            )
            entries = self._stage(
                self._open_lists(entries.where(~col("is_pivot")), labels)
            )
            entries = entries.withColumn("is_pivot", col("is_outsider") & is_sampled)
            max_outsider_cnt = (
                entries.where("is_outsider")
                .agg(zeroifnull(F.max("outsider_cnt")))
                .first()[0]
            )
            if (
                max_outsider_cnt
                and not (
                    new_edges := self._stage(self.links(entries).select("a", "b"))
                ).isEmpty()
            ):
                edges = edges.union(new_edges)
                labels = connected_components(edges)
            if max_outsider_cnt <= pivot_cnt:
                return labels

    def _open_lists(self, entries: DataFrame, labels: DataFrame) -> DataFrame:
        """Return entries of multi-component posting lists that pass the positional filter for the list's smallest set."""
        labelled = entries.select("shingle", "text_no", "size", "rest").join(
            labels, expr("text_no = node"), "left"
        )
        labelled = labelled.withColumn(
            "component", coalesce("component", "text_no")
        ).drop("node")
        list_stats = (
            labelled.groupBy("shingle", "component")
            .agg(F.count("*").alias("entry_cnt"), F.min("size").alias("least_size"))
            .groupBy("shingle")
            .agg(
                F.max(struct("entry_cnt", "component"))["component"].alias("largest"),
                (F.sum("entry_cnt") - F.max("entry_cnt")).alias("outsider_cnt"),
                F.min("least_size").alias("least_size"),
            )
        )
        return (
            lookup_join(labelled, list_stats.where(col("outsider_cnt") > 0), "shingle")
            .where(
                self._similarity.is_reached(
                    col("rest"), col("size") + col("least_size")
                )
            )
            .withColumn("is_outsider", col("component") != col("largest"))
            .drop("largest", "least_size")
        )


def _digest(text: str) -> Column:
    return unhex(sha2(whole_text(text), 256))


def _rename_for_side(df: DataFrame, side: str, names: tuple[str, ...]) -> DataFrame:
    return df.withColumnsRenamed(
        {"text_no": side} | {name: f"{name}_{side}" for name in names}
    )


def _join_pair_columns(pairs: DataFrame, texts: DataFrame, *names: str) -> DataFrame:
    """Join the named columns of `texts` onto both sides of each pair, as `<name>_a` and `<name>_b`."""
    for side in "ab":
        pairs = lookup_join(
            pairs, _rename_for_side(texts.select("text_no", *names), side, names), side
        )
    return pairs
