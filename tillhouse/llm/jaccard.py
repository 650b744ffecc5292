"""Near-duplicate detection with an exact Jaccard join on word shingles (grouped prefix join, Bouros et al., PVLDB 2012).

Under a global shingle ordering, two similar sets must share a shingle in their prefixes. Documents with the same
prefix and size are grouped. Pairs of groups that share a prefix token go through size and positional filters, and only
the remaining candidates are expanded into document pairs and verified.

A document's shingle set holds its distinct `width`-word n-grams, split on ASCII whitespace with A to Z lowercased.
A shorter document has a single shingle of all its words. A document with no words has an empty set and matches nothing.
Two documents match if their Jaccard similarity is at least `percent` percent. Rows with the same id are one document.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    md5,
    pmod,
    reverse,
    sequence,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from tillhouse.llm.components import connected_components
from tillhouse.llm.expressions import evaluate_once, prefix_sums
from tillhouse.llm.overlap import SHINGLES_PER_BUCKET, build_overlap_profiles
from tillhouse.operators.lookup import lookup
from tillhouse.operators.merge import first_per_key
from tillhouse.sources.scratch import ScratchSpace, checkpoint

# Groups and per-token posting lists larger than these limits are split, to bound the work on a skewed key.
GROUP_MEMBERS = 256
TILE_GROUPS = 1_024


def find_duplicate_clusters(
    docs: DataFrame,
    percent: int = 80,
    width: int = 5,
    *,
    bucket_shingles: int = SHINGLES_PER_BUCKET,
) -> DataFrame:
    """Return one row per non-null `doc_id` with `n_shingles` and `component_id`, the smallest id in its cluster.

    A cluster of near duplicates has quadratically many edges, but few are needed to connect it. Each document is
    therefore compared with its most likely matches first, and the full join skips pairs that are already connected.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        join = GroupedSimilarityJoin(
            build_overlap_profiles(docs, width, scratch, bucket_shingles),
            percent,
            scratch,
        )
        roots = connected_components(join.likely_links(), scratch)
        cross_edges = scratch.store(join.links_across(roots))
        if not cross_edges.isEmpty():
            roots = connected_components(
                roots.union(cross_edges.select("doc_id", "other_id")), scratch
            )
        return checkpoint(
            join.documents(roots).withColumnRenamed("root", "component_id")
        )


def find_similar_pairs(
    docs: DataFrame, percent: int = 80, width: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Return all matches as pairs of equivalence class representatives, along with the class membership.

    Documents in a class, such as exact duplicates, all match each other and are equally similar to any other document.
    Each pair has a `doc_id`, a greater `other_id` and their `similarity`. The membership has one row per non-null
    `doc_id`, with `n_shingles` and its representative's id, `class_id`.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        join = GroupedSimilarityJoin(
            build_overlap_profiles(docs, width, scratch), percent, scratch
        )
        empty_roots = docs.sparkSession.range(0).select(
            col("id").alias("node"), col("id").alias("root")
        )
        membership = join.documents(empty_roots).withColumnRenamed("root", "class_id")
        return checkpoint(join.links_across(empty_roots)), checkpoint(membership)


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, width: int = 5
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each cluster.

    If several rows have that id, the one whose text sorts first is kept. Rows with a null id cannot be compared and
    are all kept.
    """
    canonical_ids = (
        find_duplicate_clusters(docs, percent, width)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    packed = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", struct("*").alias("row")
    )
    deduplicated = first_per_key(packed, ["doc_id"], ["row.text"]).join(
        canonical_ids, "doc_id", "left_semi"
    )
    return deduplicated.select("row.*").union(docs.filter(col("doc_id").isNull()))


class GroupedSimilarityJoin:
    """The stages of the grouped prefix join over the output of `build_overlap_profiles`.

    A `roots` argument holds component assignments as returned by `connected_components`.
    """

    def __init__(self, profiles: DataFrame, percent: int, scratch: ScratchSpace):
        if not 0 < percent <= 100:
            raise ValueError("The similarity must be above 0 and at most 100 percent.")
        self._percent, self._scratch = percent, scratch
        self._profiles = scratch.store(self._with_copy_key(profiles))
        self._members = scratch.store(self._grouped(self._profiles))

    def likely_links(self) -> DataFrame:
        """Return the matches among each member's most likely candidates.

        These are the first member of its group and, for each prefix token, the document in which it comes earliest.
        """
        members = self._members
        postings = members.select("doc_id", "size", inline("prefix"))
        position = (col("size") - col("rest")).alias("position")
        anchors = postings.groupBy("token").agg(
            F.min(struct(position, "size", "rest", "doc_id")).alias("b")
        )
        joined = lookup(
            postings.select("token", struct("*").alias("a")),
            self._scratch.store(anchors),
            "token",
        )
        pairs = (
            joined.filter(self._may_link())
            .select("a.doc_id", "b.doc_id")
            .union(members.select("doc_id", "group"))
        )
        pairs = pairs.toDF("a_part", "b_part").filter("a_part != b_part").distinct()
        return self._verified(pairs, members.withColumn("part", members.doc_id)).select(
            "doc_id", "other_id"
        )

    def links_across(self, roots: DataFrame) -> DataFrame:
        """Return all matches across components. Each group is split into one subgroup (`part`) per component."""
        subgroup_id = F.min("doc_id").over(Window.partitionBy("group", "root"))
        members = self._scratch.store(
            self._with_root(self._members, roots).withColumn("part", subgroup_id)
        )
        postings = members.filter("doc_id = part").select(
            "part", "root", "size", inline("prefix")
        )
        return self._verified(self._part_pairs(postings), members)

    def documents(self, roots: DataFrame) -> DataFrame:
        """Return each document's `doc_id`, `n_shingles` and `root`."""
        sizes = self._profiles.select(
            "doc_id", col("size").alias("n_shingles"), "copy_key"
        )
        singletons = sizes.filter("copy_key IS NULL").select(
            "doc_id", "n_shingles", col("doc_id").alias("root")
        )
        key_roots = self._with_root(
            self._members.select("doc_id", "copy_key"), roots
        ).drop("doc_id")
        return singletons.unionByName(
            lookup(sizes.filter("copy_key IS NOT NULL"), key_roots, "copy_key").drop(
                "copy_key"
            )
        )

    def _links(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return (100 + self._percent) * overlap >= self._percent * (size + other_size)

    def _may_link(self) -> Column:
        """Build the size and positional filter: overlap is at most the smaller suffix from the first common token."""
        return self._links(least("a.rest", "b.rest"), col("a.size"), col("b.size"))

    def _with_copy_key(self, profiles: DataFrame) -> DataFrame:
        """Add a `copy_key` shared by matching documents with identical profiles, or null if no match is possible."""
        size = col("size")
        shared_weight = _weight(col("tokens"))
        unmatched_id = when(~self._links(shared_weight, size, size), col("doc_id"))
        can_match = (size > 0) & self._links(shared_weight, size, shared_weight)
        key = when(can_match, _digest(size, col("tokens"), unmatched_id))
        return profiles.withColumns(
            {"copy_key": key, "tokens": when(can_match, col("tokens"))}
        )

    def _grouped(self, profiles: DataFrame) -> DataFrame:
        """Return one document per copy key, with its `prefix` and the smallest id in its group as `group`.

        A prefix lists each `token` with its suffix weight `rest`, from that token to the end of the set. Shingles
        unique to the document sort first, and only their count is used.
        """
        representative = F.min(struct("doc_id", "size", "tokens")).alias("first")
        members = (
            profiles.filter("copy_key IS NOT NULL")
            .groupBy("copy_key")
            .agg(representative)
            .select("copy_key", "first.*")
        )

        suffix_weights = reverse(prefix_sums(reverse(col("tokens.weight"))))
        entries = arrays_zip("tokens.token", suffix_weights).cast(
            "array<struct<token: long, rest: long>>"
        )
        prefix = F.filter(
            entries, lambda entry: 100 * entry["rest"] >= self._percent * col("size")
        )
        keyed = members.withColumn("prefix", prefix).withColumn(
            "group", _digest(col("size"), col("prefix"))
        )

        # Range partitioning spreads a skewed group across tasks. Its consecutive rows are then split into chunks.
        partitioned = keyed.repartitionByRange("group", "doc_id").sortWithinPartitions(
            "group", "doc_id"
        )
        chunked = partitioned.withColumn(
            "run", expr(f"monotonically_increasing_id() div {GROUP_MEMBERS}")
        )
        return chunked.withColumn(
            "group", F.min("doc_id").over(Window.partitionBy("group", "run"))
        ).drop("run")

    def _part_pairs(self, postings: DataFrame) -> DataFrame:
        """Return the pairs of subgroups in different components that share a prefix token and pass the filters."""
        size, suffix_weight = col("size"), col("rest")
        # The smaller set of a matching pair passes the positional filter against itself.
        min_size = F.min(when(self._links(suffix_weight, size, size), size)).alias(
            "least_size"
        )
        token_stats = (
            postings.groupBy("token", "root")
            .agg(count("*").alias("parts"), min_size)
            .groupBy("token")
            .agg(
                F.max(struct("parts", "root"))["root"].alias("main_root"),
                F.min("least_size").alias("least_size"),
                ceil((F.sum("parts") - F.max("parts")) / TILE_GROUPS).alias("a_tiles"),
                ceil(F.sum("parts") / TILE_GROUPS).alias("b_tiles"),
            )
            .filter("a_tiles > 0")
        )
        shared_postings = lookup(postings, self._scratch.store(token_stats), "token")
        candidates = self._scratch.store(
            shared_postings.filter(self._links(suffix_weight, size, col("least_size")))
        )

        def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
            own_tile = pmod(xxhash64("part"), col(f"{side}_tiles")).alias(
                f"{side}_tile"
            )
            other_tiles = explode(
                sequence(lit(0), col(f"{other_side}_tiles") - 1)
            ).alias(f"{other_side}_tile")
            return df.select("token", struct("*").alias(side), own_tile, other_tiles)

        # Exclude each token's largest component from the probe side, so that pairs within it are never generated.
        probe_side = assign_tiles(candidates.filter("root != main_root"), "a", "b")
        return (
            probe_side.join(
                assign_tiles(candidates, "b", "a").hint("merge"),
                ["token", "a_tile", "b_tile"],
            )
            .filter(expr("a.root < b.root OR b.root = b.main_root") & self._may_link())
            .select(
                least("a.part", "b.part").alias("a_part"),
                greatest("a.part", "b.part").alias("b_part"),
            )
            .distinct()
        )

    def _verified(self, pairs: DataFrame, members: DataFrame) -> DataFrame:
        """Expand subgroup pairs into document pairs, and keep those that meet the similarity threshold.

        Both joins use plain shuffles, so adaptive query execution can split the partitions of a skewed subgroup.
        """
        for side in "ab":
            sets = members.select(
                col("part").alias(f"{side}_part"),
                struct("doc_id", "size", "tokens").alias(side),
            )
            pairs = pairs.join(sets, f"{side}_part")
        merged = sort_array(concat("a.tokens", "b.tokens"))
        overlap = evaluate_once(
            merged,
            lambda tokens: _weight(
                F.filter(tokens, lambda token, i: token == get(tokens, i - 1))
            ),
        )
        return pairs.filter(self._links(overlap, col("a.size"), col("b.size"))).select(
            least("a.doc_id", "b.doc_id").alias("doc_id"),
            greatest("a.doc_id", "b.doc_id").alias("other_id"),
            (overlap / (col("a.size") + col("b.size") - overlap)).alias("similarity"),
        )

    @staticmethod
    def _with_root(members: DataFrame, roots: DataFrame) -> DataFrame:
        joined = members.join(
            roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        return joined.withColumn("root", coalesce("root", "doc_id"))


def _weight(tokens: Column) -> Column:
    return aggregate(
        tokens, lit(0).cast("long"), lambda acc, token: acc + token["weight"]
    )


def _digest(*values: Column) -> Column:
    return unhex(md5(to_json(struct(*values))))
