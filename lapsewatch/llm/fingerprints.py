"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, 2008), in built-in functions only.

Common words such as articles abound in prose and are scarce in menus and adverts. A spot signature
is such an anchor with a chain of the content words that follow it, so a document's set of signatures
describes its prose. Sets are partitioned by length such that similar ones lie in the same or in
adjacent partitions, and only pairs that survive this and the other bounds are intersected.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from lapsewatch.llm.components import connected_components
from lapsewatch.llm.prefixes import exact_ratio, shared_prefixes
from lapsewatch.sources.storage import materialize

# Articles, forms of "to be", conjunctions and prepositions of English, German, French and Spanish.
STOP_WORDS = tuple("""
    a an the is are was be and that of to in for on with as by it
    der die das den dem des ein eine ist und von zu mit im auf für
    le la les un une est et que de du en dans pour par sur au
    el los las una es y del al por con para se
    """.split())

# A text with a smaller share of anchors among its words is no prose that these could describe.
MIN_ANCHOR_FRACTION = 0.02

HEADS_PER_LIST = 8


@dataclass(frozen=True)
class SpotSigs:
    """How signatures are formed and compared.

    A chain takes every ``distance``-th content word after its anchor, ``chain`` in all or as many as
    are left. Two sets match from a Jaccard similarity of ``threshold`` on.
    """

    anchors: tuple[str, ...] = STOP_WORDS
    chain: int = 2
    distance: int = 1
    threshold: float = 0.8

    def signatures(self, text: Column) -> Column:
        """The sorted 64-bit hashes of a whole text's distinct signatures.

        Words are lower-cased runs of letters, marks and digits. The start of a text is an anchor too,
        so only a text without words, such as a null or empty one, has no signature. In a text with no
        anchors or under ``MIN_ANCHOR_SHARE`` of them, such as a list, code or another language, every word
        is an anchor. Near copies on either side of that share do not match.
        """
        found = regexp_extract_all(
            lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{M}\p{N}]+"), 0
        )

        def chains(words: Column) -> Column:
            spots = array_compact(
                transform(
                    words, lambda word, place: when(word.isin(*self.anchors), place)
                )
            )

            def from_anchors(content: Column) -> Column:
                # Of the words before the n-th anchor, all but n are content words.
                anchored = transform(
                    spots,
                    lambda place, n: self._hash_chain(words[place], content, place - n),
                )
                scarce = size(words) - size(content) < MIN_ANCHOR_FRACTION * size(words)
                further = transform(
                    content,
                    lambda word, place: self._hash_chain(word, content, place + 1),
                )
                anchored = concat(anchored, when(scarce, further).otherwise(array()))
                return array_append(
                    anchored,
                    when(size(words) > 0, self._hash_chain(lit(""), content, 0)),
                )

            return _bind(
                F.filter(words, lambda word: ~word.isin(*self.anchors)), from_anchors
            )

        return sort_array(array_distinct(array_compact(_bind(found, chains))))

    def partition(self, length: Column) -> Column:
        """The partition of a set by its length, -1 if empty. Each is as wide as matching sets can differ."""
        return coalesce(floor(log(length) / (1e-9 - math.log(self.threshold))), lit(-1))

    def matches(self, left: Column, right: Column) -> Column:
        """Whether two sets match, intersecting them only if their partitions and lengths allow it."""
        sizes = size(left).cast("long"), size(right).cast("long")
        similar = self._overlap_suffices(
            size(array_intersect(left, right)).cast("long"), sizes[0] + sizes[1]
        )
        adjacent = F.abs(self.partition(sizes[0]) - self.partition(sizes[1])) <= 1
        return when(adjacent & self._lengths_allow(*sizes), similar).otherwise(False)

    def fingerprint(self, docs: DataFrame) -> DataFrame:
        """Add ``signatures`` and ``fingerprint``, their :func:`digest`, to every row; both replace."""
        signed = docs.withColumn("signatures", self.signatures(col("text")))
        return signed.withColumn("fingerprint", hash_signatures(col("signatures")))

    def group(self, docs: DataFrame) -> DataFrame:
        """Each row's ``doc_id``, ``fingerprint`` and ``class_id``: the smallest id that matches lead to.

        A text without signatures matches nothing, and a row without an id has no class. Repeated rows
        stay repeated. Equal sets are compared once, whatever their number.
        """
        signed = materialize(
            self.fingerprint(docs).select("doc_id", "fingerprint", "signatures")
        )
        firsts = (
            signed.filter("size(signatures) > 0")
            .groupBy("fingerprint")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        firsts = materialize(firsts)
        sets = materialize(
            signed.join(firsts, ["doc_id", "fingerprint"]).dropDuplicates(
                ["doc_id", "fingerprint"]
            )
        )
        classes = firsts.join(self.components(sets), "doc_id", "left")
        classes = materialize(
            classes.selectExpr(
                "fingerprint", "coalesce(component_id, doc_id) AS class_id"
            )
        )
        class_id = "IF(doc_id IS NULL, NULL, coalesce(class_id, doc_id)) AS class_id"
        return signed.join(classes, "fingerprint", "left").selectExpr(
            "doc_id", "fingerprint", class_id
        )

    def inverted_lists(self, sets: DataFrame) -> DataFrame:
        """Rows ``(list, doc_id, size, rest, indexed, probes)`` of stored sets; a list is a partition's signature.

        A set is ``indexed`` under its rarest signatures, in its own partition and the next, and ``probes``
        its own for partners that are no longer. See :func:`shared_prefixes` for the bounds.
        """
        own = self.partition(col("size"))
        entries = shared_prefixes(sets, "signatures", exact_ratio(self.threshold))
        entries = entries.withColumn(
            "probes", expr("explode(IF(indexed, array(true, false), array(true)))")
        )
        listed = xxhash64(when(col("probes"), own).otherwise(own + 1), "element")
        return entries.select(
            listed.alias("list"), "doc_id", "size", "rest", "indexed", "probes"
        )

    def components(self, sets: DataFrame) -> DataFrame:
        """Rows ``(doc_id, component_id)`` for those stored rows ``(doc_id, signatures)`` that match another.

        Each set first meets a few heads of its lists. That joins a mass of near copies in linear work,
        and only the sets that it leaves outside a list's largest class meet the rest of that list.
        """
        entries = materialize(self.inverted_lists(sets))
        slot = expr(f"pmod(hash(doc_id), {HEADS_PER_LIST}) AS slot")
        heads = materialize(
            entries.filter("indexed")
            .groupBy("list", slot)
            .agg(F.min("doc_id").alias("other"))
        )
        early = connected_components(
            self._matching(entries.filter("probes").join(heads, "list"), sets)
        )

        classed = entries.join(early, "doc_id", "left")
        classed = materialize(
            classed.select(
                *entries.columns, coalesce("component_id", "doc_id").alias("class")
            )
        )
        largest = expr("max(struct(count, class)).class AS class")
        leading = materialize(
            classed.groupBy("list", "class").count().groupBy("list").agg(largest)
        )
        outsiders = materialize(classed.join(leading, ["list", "class"], "left_anti"))
        pairs = self._candidates(classed, outsiders).union(
            self._candidates(outsiders, classed)
        )
        return connected_components(early.union(self._matching(pairs, sets)))

    def _candidates(self, probing: DataFrame, listed: DataFrame) -> DataFrame:
        """Each probing set with the indexed ones of other classes that are no longer, and whose rests may do."""
        renamed = (f"{name} AS other_{name}" for name in ("size", "rest", "class"))
        others = listed.filter("indexed").selectExpr(
            "list", "doc_id AS other", *renamed
        )
        pairs = (
            probing.filter("probes")
            .join(others, "list")
            .filter("class != other_class AND other_size <= size")
        )
        possible = self._overlap_suffices(
            least("rest", "other_rest"), col("size") + col("other_size")
        )
        return pairs.filter(possible).select("doc_id", "other")

    def _matching(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        pairs = pairs.selectExpr(
            "least(doc_id, other) AS doc_id", "greatest(doc_id, other) AS other"
        )
        pairs = pairs.filter("doc_id < other").distinct().join(sets, "doc_id")
        pairs = pairs.join(
            sets.selectExpr("doc_id AS other", "signatures AS other_signatures"),
            "other",
        )
        return pairs.filter(
            self.matches(col("signatures"), col("other_signatures"))
        ).select("doc_id", "other")

    def _overlap_suffices(self, common: Column, both_lengths: Column) -> Column:
        ratio = exact_ratio(self.threshold)
        return (
            common * (ratio.numerator + ratio.denominator)
            >= both_lengths * ratio.numerator
        )

    def _lengths_allow(self, left: Column, right: Column) -> Column:
        ratio = exact_ratio(self.threshold)
        return (
            least(left, right) * ratio.denominator
            >= greatest(left, right, lit(1)) * ratio.numerator
        )

    def _hash_chain(
        self, anchor: Column, content: Column, passed: Column | int
    ) -> Column:
        steps = range(self.distance - 1, self.chain * self.distance, self.distance)
        return xxhash64(anchor, *(get(content, passed + step) for step in steps))


def hash_signatures(signatures: Column) -> Column:
    """A set of signatures as 64 hexadecimal digits."""
    return sha2(array_join(signatures.cast("array<string>"), ","), 256)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """The Jaccard similarity of two sets of signatures; two empty sets are alike."""
    lengths = size(left) + size(right)
    common = size(array_intersect(left, right))
    return _bind(
        common, lambda shared: coalesce(try_divide(shared, lengths - shared), lit(1.0))
    )


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once, even if ``body`` uses it for every element of an array."""
    return transform(array(value), body)[0]
