"""Fingerprint the prose content of documents with SpotSigs (Theobald, Siddharth and Paepcke, 2008).

Articles and forms of "to be" are frequent in prose and rare in menus, tables and advertisements. A signature is one
such anchor with a chain of the content words after it, and a fingerprint is the set of a text's signatures. Only
built-in Spark functions are used.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import ColumnOrName
from tillroll.llm import set_families
from tillroll.llm.corpus import materialize_with_shuffle_cleanup, select_texts
from tillroll.llm.expressions import let, null_to_empty, sha256
from tillroll.llm.set_families import (
    MAX_SETS_PER_PARTITION,
    meets_jaccard_threshold,
    count_overlap,
)
from tillroll.operators.joins import lookup_join, tiled_join
from tillroll.operators.ordering import dedupe_by_key, top_k
from tillroll.workspace import release_materialized

# Articles and forms of "to be" in English, German, French and Spanish.
ANCHOR_WORDS = frozenset(
    "a an the this that is are was be "
    "der die das den dem des ein eine ist "
    "le la les un une du est "
    "el los las una del es".split()
)
# Other function words in those languages. Chains skip these as well as the anchors.
STOP_WORDS = frozenset(
    "of and to in it for on with as by at from "
    "und von zu mit sich auf für im nicht als "
    "de et en que pour par qui dans avec sur pas au "
    "y se por con no su para al lo".split()
)
POSTING_LIST_KEYS = ["token", "partition"]
N_CENTRAL_SETS = 32


@dataclass(frozen=True)
class SpotRule:
    """SpotSigs settings: a chain takes every ``spot_distance``-th content word after an anchor, up to ``chain_length``.

    A text with fewer than ``min_spots`` distinct chains has too little prose, so every word is treated as an anchor.
    The same applies to any gap without anchors that has at least ``stretch_words`` or covers over half of the text.
    This ignores short menus, but keeps a header and footer from determining the fingerprint of a non-prose body.
    """

    anchors: frozenset[str] = ANCHOR_WORDS
    function_words: frozenset[str] = STOP_WORDS
    spot_distance: int = 1
    chain_length: int = 3
    min_spots: int = 4
    stretch_words: int = 64

    def signatures(self, text: ColumnOrName) -> Column:
        """Return the sorted, distinct 64-bit signatures of a text, ignoring case and punctuation.

        Null and empty texts have none. Any other text without a letter or digit is hashed whole as a single signature.
        """
        text = null_to_empty(text)
        words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)
        fallback = F.when(text != "", F.array(F.xxhash64(text))).otherwise(F.array())
        hashes = let(
            words,
            lambda tokens: F.when(F.size(tokens) > 0, self._chains(tokens)).otherwise(
                fallback
            ),
        )
        return F.sort_array(F.array_distinct(hashes))

    def _chains(self, words: Column) -> Column:
        anchors = sorted(self.anchors)
        skip_words = sorted(self.anchors | self.function_words)
        offsets = range(
            self.spot_distance - 1,
            self.spot_distance * self.chain_length,
            self.spot_distance,
        )

        def hash_chain(anchor: Column, tokens: Column, start: Column) -> Column:
            return F.xxhash64(
                anchor, *(F.get(tokens, start + offset) for offset in offsets)
            )

        def find_positions(target_words: list[str]) -> Column:
            return F.filter(
                F.transform(
                    words, lambda word, pos: F.when(word.isin(target_words), pos)
                ),
                F.isnotnull,
            )

        def hash_anchor_chains(content_words: Column) -> Column:
            """Hash the chain at each anchor. The i-th skip word, at position pos, has pos - i content words before it."""
            positions = find_positions(skip_words)
            hashes = F.transform(
                positions,
                lambda pos, i: F.when(
                    words[pos].isin(anchors),
                    hash_chain(words[pos], content_words, pos - i),
                ),
            )
            return F.array_distinct(F.filter(hashes, F.isnotnull))

        def hash_range(first: Column, last: Column) -> Column:
            return F.transform(
                F.sequence(first, last),
                lambda pos: hash_chain(words[pos], words, pos + 1),
            )

        def hash_long_gaps(boundaries: Column) -> Column:
            def hash_gap_after(boundary: Column, i: Column) -> Column:
                length = F.get(boundaries, i + 1) - boundary - 1
                is_long = (length >= self.stretch_words) | (2 * length > F.size(words))
                return F.when(is_long, hash_range(boundary + 1, boundary + length))

            return F.flatten(
                F.filter(F.transform(boundaries, hash_gap_after), F.isnotnull)
            )

        anchor_hashes = let(
            F.filter(words, lambda word: ~word.isin(skip_words)), hash_anchor_chains
        )
        gap_hashes = let(
            F.concat(
                F.array(F.lit(-1)), find_positions(anchors), F.array(F.size(words))
            ),
            hash_long_gaps,
        )
        fallback = hash_range(F.lit(0), F.size(words) - 1)
        return let(
            anchor_hashes,
            lambda hashes: F.when(
                F.size(hashes) >= self.min_spots, F.concat(hashes, gap_hashes)
            ).otherwise(fallback),
        )


def fingerprint(signatures_col: str) -> Column:
    """Return a digest that is equal for equal sets of signatures."""
    return F.substring(
        sha256(F.array_join(F.col(signatures_col).cast("array<string>"), ",")), 1, 32
    )


def jaccard_similarity(left_col: str, right_col: str) -> Column:
    """Return the Jaccard similarity of two sets of signatures, or 1 if both are empty."""
    total = F.size(left_col) + F.size(right_col)
    similarity = let(
        count_overlap(left_col, right_col),
        lambda overlap: F.try_divide(overlap, total - overlap),
    )
    return F.coalesce(similarity, F.lit(1.0))


def compare_versions(
    df: DataFrame, versions: Mapping[str, str], rule: SpotRule = SpotRule()
) -> DataFrame:
    """Add the ``fingerprint`` of each row's ``text``, and compare it with other texts in the same row.

    ``versions`` maps a name to each text column to compare. The result has ``<name>_fingerprint`` and the Jaccard
    similarity ``near_<name>`` for each. Null texts are treated as empty.
    """
    version_cols = [
        rule.signatures(column).alias(f"{name}_signatures")
        for name, column in versions.items()
    ]
    with_signatures = df.select(
        F.struct("*").alias("row"),
        rule.signatures("text").alias("signatures"),
        *version_cols,
    )
    row = F.col("row").withField("fingerprint", fingerprint("signatures"))
    for name in versions:
        row = row.withField(f"{name}_fingerprint", fingerprint(f"{name}_signatures"))
        row = row.withField(
            f"near_{name}", jaccard_similarity("signatures", f"{name}_signatures")
        )
    return with_signatures.select(row.alias("row")).select("row.*")


def match_fingerprints(
    docs: DataFrame, similarity: float = 0.8, rule: SpotRule = SpotRule()
) -> DataFrame:
    """Cluster near duplicates, returning each row's ``doc_id``, ``signatures``, ``fingerprint`` and ``class_id``.

    Documents match if their Jaccard similarity is at least ``similarity``, and ``class_id`` is the smallest id in the
    connected component. No match is missed. Null and empty texts match each other. There is one output row per input
    row; ``class_id`` is null only if every id in the component is null.
    """
    threshold_pct = set_families.as_percent(similarity)
    with_signatures = select_texts(docs).select(
        "doc_id", rule.signatures("text").alias("signatures")
    )
    with_signatures = materialize_with_shuffle_cleanup(
        with_signatures.withColumn("fingerprint", fingerprint("signatures"))
    )
    deduped = dedupe_by_key(
        with_signatures, ["fingerprint"], [F.asc_nulls_last("doc_id")]
    ).withColumnRenamed("doc_id", "first")
    sets = materialize_with_shuffle_cleanup(
        deduped.withColumn("set_id", F.monotonically_increasing_id())
    )

    families = set_families.assign_base_sets(
        _build_ranked_sets(sets, threshold_pct), threshold_pct
    )
    components = set_families.propagate_component_minimum(
        sets.drop("signatures"), _find_spanning_edges(families, threshold_pct)
    )
    components = materialize_with_shuffle_cleanup(
        components.select("fingerprint", F.col("first").alias("class_id"))
    )
    release_materialized(sets)
    return lookup_join(with_signatures, components, "fingerprint").select(
        "doc_id", "signatures", "fingerprint", "class_id"
    )


def _build_ranked_sets(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Rank each set's signatures by frequency, dropping sets that share too few with the corpus to match any other."""
    postings = sets.select(
        "set_id", F.size("signatures").cast("bigint").alias("size"), "signatures"
    )
    postings = postings.select("set_id", "size", F.explode("signatures").alias("token"))
    frequencies = materialize_with_shuffle_cleanup(
        postings.groupBy("token").count().filter("count > 1")
    )
    ranked = lookup_join(postings, frequencies, "token").groupBy("set_id", "size")
    ranked = ranked.agg(
        F.sort_array(F.collect_list(F.struct("count", "token")))["token"].alias(
            "shared"
        ),
        (1 - F.sum(1 - 1 / F.col("count")) / F.col("size")).alias("novelty"),
    )
    return materialize_with_shuffle_cleanup(
        ranked.filter(
            F.size("shared").cast("bigint") * 100 >= F.col("size") * threshold_pct
        )
    )


def _find_spanning_edges(families: DataFrame, threshold_pct: int) -> DataFrame:
    """Find enough edges to span each component of the match graph. A ``core`` is a group known to be connected.

    If a posting list has many sets outside its largest core, they are first compared with only a few central sets.
    That merges most of them into the core and leaves few for the full search.
    """
    edges = set_families.get_core_edges(families)
    postings = _build_postings(
        families.withColumn("core", F.expr("if(is_core, base_id, set_id)")),
        threshold_pct,
    )
    if not postings.filter(
        F.col("n_outsiders") > MAX_SETS_PER_PARTITION.of(families)
    ).isEmpty():
        central = top_k(
            postings,
            N_CENTRAL_SETS,
            ["entry.novelty", "entry.set_id"],
            per=POSTING_LIST_KEYS,
        ).drop("rank")
        edges = materialize_with_shuffle_cleanup(
            edges.union(
                _match_postings(
                    postings,
                    materialize_with_shuffle_cleanup(central),
                    families,
                    threshold_pct,
                )
            )
        )
        merged = set_families.propagate_component_minimum(
            families.withColumn("first", F.col("set_id")), edges
        )
        postings = _build_postings(
            materialize_with_shuffle_cleanup(merged.withColumnRenamed("first", "core")),
            threshold_pct,
        )
    return edges.union(_match_postings(postings, postings, families, threshold_pct))


def _build_postings(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return each ``entry`` of the posting lists that contain multiple cores, with the list's ``largest`` core.

    Length partitions grow geometrically so that matching sets fall in the same or adjacent partitions. Each partition
    has its own posting lists, and a set is indexed in its ``home`` partition and the next one.
    """
    length_partition = F.floor(F.log("size") / math.log(101 / threshold_pct)).alias(
        "home"
    )
    parity = F.expr(
        "aggregate(shared, 0L, (bits, token) -> bits ^ shiftleft(1L, int(token & 63))) AS parity"
    )
    sets = sets.select(
        "set_id",
        "core",
        "size",
        "novelty",
        F.size("shared").alias("n_shared"),
        length_partition,
        parity,
        "shared",
    )
    postings = set_families.prefix_postings(sets, threshold_pct)
    postings = postings.selectExpr("*", "explode(array(home, home + 1)) AS partition")
    list_stats = (
        postings.groupBy(*POSTING_LIST_KEYS, "core").count().groupBy(POSTING_LIST_KEYS)
    )
    list_stats = list_stats.agg(
        F.max_by("core", "count").alias("largest"),
        F.expr("sum(count) - max(count) AS n_outsiders"),
    )
    entry = F.struct(*sets.drop("shared").columns, "position").alias("entry")
    return materialize_with_shuffle_cleanup(
        lookup_join(
            postings,
            materialize_with_shuffle_cleanup(list_stats.filter("n_outsiders > 0")),
            POSTING_LIST_KEYS,
        ).select(*list_stats.columns, entry)
    )


def _match_postings(
    postings: DataFrame, targets: DataFrame, sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Match the ``postings`` outside each posting list's largest core against that list's ``targets`` in other cores.

    A candidate pair is pruned if too few signatures follow their common one, or if their ``parity`` bitmaps differ in
    too many bits: each signature flips one of the 64 bits, so two sets differ in at least as many signatures as bits.
    """
    probes = postings.filter("entry.core != largest").selectExpr(
        *POSTING_LIST_KEYS, "entry AS a"
    )
    candidates = tiled_join(
        probes, targets.selectExpr(*POSTING_LIST_KEYS, "entry AS b"), POSTING_LIST_KEYS
    )
    parity_bound = "(a.n_shared + b.n_shared - bit_count(a.parity ^ b.parity)) div 2"
    max_overlap = F.expr(
        f"least(a.size - a.position, b.size - b.position, {parity_bound})"
    )
    candidates = candidates.filter(
        "a.core != b.core AND greatest(a.home, b.home) = partition"
    )
    candidates = candidates.filter(
        meets_jaccard_threshold(
            max_overlap, F.col("a.size"), F.col("b.size"), threshold_pct
        )
    )
    pairs = candidates.selectExpr(
        "least(a.set_id, b.set_id) AS set_id",
        "greatest(a.set_id, b.set_id) AS other_id",
    )

    sets = sets.select("set_id", "size", "shared")
    other_sets = sets.toDF("other_id", "other_size", "other_shared")
    is_match = meets_jaccard_threshold(
        count_overlap("shared", "other_shared"),
        F.col("size"),
        F.col("other_size"),
        threshold_pct,
    )
    return (
        materialize_with_shuffle_cleanup(pairs.distinct())
        .join(sets, "set_id")
        .join(other_sets, "other_id")
        .filter(is_match)
        .select(pairs.columns)
    )
