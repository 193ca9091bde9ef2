"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, 2008), with built-in functions only.

A *spot signature* is a common word, its anchor, and the chain of content words that follows it. Anchors are dense
in running prose and rare in menus, tables and advertisements, so a text's set of signatures describes its prose.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import dropping_shuffle_files, let
from tillhouse.llm.ordering import RangeBounds
from tillhouse.operators.graph import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.storage.scratch import materialize

# Articles, forms of "to be", and the commonest conjunctions and prepositions of English, German, French and Spanish.
ANCHORS = (
    *"the a an is are was were be of and to in that".split(),
    *"der die das den dem des ein eine ist sind und von zu".split(),
    *"le la les un une du est sont de et en que".split(),
    *"el los las una es son del y".split(),
)

SIGNATURE_DIGITS = 12


def spot_signatures(
    text: Column | str,
    anchors: Sequence[str] = ANCHORS,
    skipped: Sequence[str] = (),
    distance: int = 1,
    chain: int = 3,
) -> Column:
    """The sorted set of a text's signatures, as 48-bit hashes.

    Words are runs of letters and digits in lower case. After each anchor, every ``distance``-th content word joins
    the chain until it has ``chain`` words or the text ends; ``anchors`` and ``skipped`` words aren't content. A text
    without any such chain has one signature of all its words, so a set is never empty. Null counts as empty.
    """
    common = sorted({*anchors, *skipped})

    def of_words(words: Column) -> Column:
        def of_content(content: Column) -> Column:
            def spot(place: Column, common_before: Column) -> Column:
                links = [
                    F.get(content, place - common_before + link * distance - 1)
                    for link in range(1, chain + 1)
                ]
                return F.when(
                    words[place].isin(*anchors) & links[0].isNotNull(),
                    F.xxhash64(words[place], *links),
                )

            places = F.array_compact(
                F.transform(words, lambda word, place: F.when(word.isin(common), place))
            )
            return F.array_compact(F.transform(places, spot))

        spots = let(F.filter(words, lambda word: ~word.isin(common)), of_content)
        return let(
            spots,
            lambda found: F.when(F.size(found) > 0, found).otherwise(
                F.array(F.xxhash64(words))
            ),
        )

    hashes = let(
        F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
        ),
        of_words,
    )
    shortened = F.transform(
        hashes, lambda each: F.shiftrightunsigned(each, 64 - 4 * SIGNATURE_DIGITS)
    )
    return F.sort_array(F.array_distinct(shortened))


def signatures_to_hex(signatures: Column | str) -> Column:
    """A set of signatures as text, twelve hexadecimal digits for each."""
    return F.lower(
        F.array_join(
            F.transform(
                signatures, lambda each: F.lpad(F.hex(each), SIGNATURE_DIGITS, "0")
            ),
            "",
        )
    )


def jaccard_similarity(first: Column | str, second: Column | str) -> Column:
    """The Jaccard similarity of two sets of signatures."""
    sizes = F.size(first) + F.size(second)
    return let(
        F.size(F.array_intersect(first, second)),
        lambda shared: shared / (sizes - shared),
    )


def length_partition(size: Column, threshold: float) -> Column:
    """A range of set sizes so wide that two sets can be ``threshold`` alike only in the same or adjacent ranges."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and at most at 1")
    starts = [1]
    while starts[-1] < 2**31:
        starts.append(int(starts[-1] / min(threshold, 0.9)) + 1)
    return RangeBounds(
        F.expr(f"array({', '.join(f'{start}L' for start in starts)})"), len(starts)
    ).reached_by(size)


def are_near_duplicates(
    first: Column | str, second: Column | str, threshold: float = 0.8
) -> Column:
    """Whether two sets are ``threshold`` alike. They are intersected only if their sizes leave that possible."""
    sizes = F.size(first), F.size(second)
    possible = F.least(*sizes) / F.greatest(*sizes) >= threshold
    return F.when(possible, jaccard_similarity(first, second) >= threshold).otherwise(
        False
    )


def _build_postings(sets: DataFrame, exact: Fraction) -> DataFrame:
    """``(list, node, size, remaining)``: each set under its rarest shared signatures, in its partition and the next.

    Only as many are listed as a set could lack and still be near, plus one, so any two near sets share a list.
    ``remaining`` counts its shared signatures from that one on: all it can have in common with a set it first meets.
    """
    postings = sets.selectExpr(
        "node", "bigint(size(signatures)) AS size", "explode(signatures) AS signature"
    )
    shared = materialize(postings.groupBy("signature").count().filter("count > 1"))
    by_rarity = F.sort_array(F.collect_list(F.struct("count", "signature")))[
        "signature"
    ].alias("shared")
    ordered = (
        lookup_join(postings, shared, "signature")
        .groupBy("node", "size")
        .agg(by_rarity)
    )
    needed = F.expr(
        f"(size * {exact.numerator} + {exact.denominator - 1}) div {exact.denominator}"
    )
    rarest = F.slice(
        "shared", 1, F.greatest(F.size("shared") - needed + 1, F.lit(0)).cast("int")
    )
    own = length_partition(F.col("size"), float(exact)).alias("own")
    both_lists = (
        "explode(array(xxhash64(signature, own), xxhash64(signature, own + 1))) AS list"
    )
    places = F.posexplode(rarest).alias("place", "signature")
    listed = ordered.select(
        "node", "size", own, F.size("shared").alias("n_shared"), places
    )
    return materialize(
        listed.selectExpr(
            both_lists, "node", "size", "bigint(n_shared - place) AS remaining"
        )
    )


def build_inverted_index(sets: DataFrame, threshold: float) -> DataFrame:
    """``(list, node, leader)`` for sets given as ``(node, signatures)``, such that any two near sets share a list.

    A list's ``leader`` is its smallest set that has enough signatures remaining to be near one of its own size. A set
    with too few for the leader's size has too few for any partner there, and is pruned. Pages that share no more
    than a template thus stay in its lists only if they are near the leader.
    """
    exact = Fraction(threshold).limit_denominator(10**6)

    def could_match(size: str) -> Column:
        return F.expr(
            f"remaining * {exact.numerator + exact.denominator} >= (size + {size}) * {exact.numerator}"
        )

    entries = _build_postings(sets, exact)
    smallest = F.min(F.struct("size", "node")).alias("leader")
    leaders = materialize(
        entries.filter(could_match("size")).groupBy("list").agg(smallest)
    )
    pruned = lookup_join(entries, leaders, "list").filter(could_match("leader.size"))
    return materialize(pruned.selectExpr("list", "node", "leader.node AS leader"))


def _verify_candidate_pairs(
    candidates: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    pairs = materialize(
        candidates.select("node", "other").filter("node <> other").distinct()
    )
    others = sets.selectExpr("node AS other", "signatures AS other_signatures")
    both = lookup_join(
        lookup_join(pairs, sets, "node"), others, "other", keys_like=pairs
    )
    return materialize(
        both.filter(
            are_near_duplicates("signatures", "other_signatures", threshold)
        ).select("node", "other")
    )


def cluster_by_signatures(signed: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``(doc_id, class_id)`` for each row with ``signatures``: the smallest id that near sets connect it to.

    Equal sets are matched once. Each inverted list is first compared with just its leader, which connects
    a group of near copies in linear time. Only the pairs of a list that are still apart are compared after that, so no
    connection is lost. Repeated rows share a class, and a null ``doc_id`` names none.
    """
    with dropping_shuffle_files(signed.sparkSession):
        signed = materialize(
            signed.select(
                "doc_id", "signatures", F.xxhash64("signatures").alias("node")
            )
        )
        sets = signed.select("node", "signatures").dropDuplicates(["node"])
        lists = build_inverted_index(sets, threshold)
        sets = materialize(
            sets.join(lists.select("node").distinct(), "node", "left_semi")
        )

    links = _verify_candidate_pairs(
        lists.withColumnRenamed("leader", "other"), sets, threshold
    )
    connected = materialize(connected_components(sets.select("node"), links))
    members = materialize(lookup_join(lists.drop("leader"), connected, "node"))
    sizes = members.groupBy("list", "component").count()
    largest = sizes.groupBy("list").agg(F.max_by("component", "count").alias("largest"))
    apart = lookup_join(members, materialize(largest), "list").filter(
        "component <> largest"
    )
    apart = materialize(
        apart.selectExpr("list", "node AS other", "component AS other_component")
    )
    undecided = lookup_join(members, apart, "list").filter(
        "component <> other_component"
    )
    links = links.union(_verify_candidate_pairs(undecided, sets, threshold))

    nodes = materialize(connected_components(signed.select("doc_id", "node"), links))
    names = nodes.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return lookup_join(nodes, names, "component").select("doc_id", "class_id")
