"""Document fingerprints made of spot signatures, and the matching of them, all in SQL.

The method is that of Theobald, Siddharth and Paepcke, "SpotSigs" (2008). A signature is a common
word, the anchor, with the chain of content words that follows it. Anchors abound in prose and are
rare in menus and tables, so the set of signatures stands for what a document says rather than for
its frame. Sets are compared by Jaccard similarity. Two sets can be no more alike than their
lengths are, so matching partitions them by length and looks only into neighbouring partitions.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    expr,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    lpad,
    md5,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from almoner.llm.links import deduplicate_nodes
from almoner.llm.tasks import temp_column_name, clean_text_column
from almoner.operators.frames import (
    materialize_with_cleanup,
    materialize,
    summarize,
    union_all,
)
from almoner.operators.graphs import connected_components
from almoner.operators.joins import join_with_auto_broadcast, lookup, tiled_join

# Articles and forms of "to be" and "to have" in English, German, French and Spanish.
ANTECEDENTS = """a an the is are was were be been has have had
    der die das den dem des ein eine einen ist sind war hat
    le la les un une du est sont
    el los las una es son""".split()

# The other function words of those languages, which a chain passes over.
STOPWORDS = """and or but of to in on at by for from with as that this it not
    und oder zu von mit auf für im als sich nicht
    et ou de à au en dans sur pour par avec que qui pas
    y o del al con por para se su no""".split()

# Words farther than this from every anchor, as in other languages, start chains of their own. Of
# those, the ones that hash lowest are signatures: one in STRAYS_PER_SIGNATURE, or LEAST_STRAYS.
ANTECEDENT_WINDOW = 6
UNCOVERED_WORDS_PER_SIGNATURE = 8
MIN_UNCOVERED_SIGNATURES = 16


@dataclass(frozen=True)
class SpotSignatureConfig:
    """Chains of ``chain_length`` content words, ``distance`` apart, after each of ``anchors``."""

    anchors: tuple[str, ...] = tuple(ANTECEDENTS)
    fillers: tuple[str, ...] = tuple(STOPWORDS)
    chain_length: int = 2
    distance: int = 1

    def signatures(self, text: Column) -> Column:
        """The sorted, distinct 64-bit signatures of a text that is not null.

        No long stretch goes unsigned, whether or not the text has anchors elsewhere. A text without
        words has one signature, of itself. A chain that meets the end of the text is shorter.
        """
        links = [self.distance * (link + 1) - 1 for link in range(self.chain_length)]
        common = [*self.anchors, *self.fillers]

        def chain(anchor: Column, words: Column, start: Column) -> Column:
            return xxhash64(anchor, *(get(words, start + link) for link in links))

        def at_places(words: Column, places: Column) -> Column:
            def spotted(content: Column) -> Column:
                # The n-th common word, at place p, is followed by content word number p - n.
                def at_place(p: Column, n: Column) -> Column:
                    return when(
                        words[p].isin(*self.anchors), chain(words[p], content, p - n)
                    )

                return array_compact(transform(places, at_place))

            anchored = _let(F.filter(words, lambda word: ~word.isin(common)), spotted)
            unreached = _uncovered_positions(
                F.filter(places, lambda p: words[p].isin(*self.anchors)), words
            )
            strays = transform(unreached, lambda at: chain(words[at], words, at + 1))
            signed = concat(
                anchored, _let(sort_array(array_distinct(strays)), _take_smallest)
            )
            return when(size(words) > 0, signed).otherwise(array(xxhash64(text)))

        def of_words(words: Column) -> Column:
            places = array_compact(
                transform(words, lambda w, at: when(w.isin(common), at))
            )
            return _let(places, lambda found: at_places(words, found))

        words = regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
        return sort_array(array_distinct(_let(words, of_words)))


def with_signatures(
    documents: DataFrame,
    spots: SpotSignatureConfig = SpotSignatureConfig(),
    text_column: str = "text",
    name: str = "signatures",
) -> DataFrame:
    """Add, or replace, a column with the signatures of each whole text. Nothing is shuffled.

    Null counts as the empty text. Equal texts, and so repeated rows, get equal signatures, and
    every text gets at least one. An empty table stays empty.
    """
    # As a generator's output the column is computed once, however often later steps refer to it.
    computed = temp_column_name()
    once = explode_outer(array(spots.signatures(clean_text_column(text_column))))
    return (
        documents.withColumn(computed, once)
        .withColumn(name, col(computed))
        .drop(computed)
    )


def fingerprint(signatures: Column) -> Column:
    """Signatures as text, 16 hex digits each."""
    return array_join(transform(signatures, lambda one: lpad(F.hex(one), 16, "0")), "")


def length_partition(signatures: Column, threshold: float) -> Column:
    """Sets that reach ``threshold`` lie in the same partition or in neighbouring ones."""
    return floor(log(size(signatures)) / (1e-6 - math.log(threshold)))


def jaccard_similarity(one: Column, other: Column, threshold: float = 0.0) -> Column:
    """The Jaccard similarity of two sets of signatures.

    Where their lengths alone rule out ``threshold``, it is 0 and they are not compared.
    """
    sizes = size(one), size(other)
    jaccard = _let(
        size(array_intersect(one, other)), lambda n: n / (sizes[0] + sizes[1] - n)
    )
    return when(least(*sizes) / greatest(*sizes) >= threshold, jaccard).otherwise(0.0)


def with_similarity_to(
    signed: DataFrame,
    text_column: str,
    spots: SpotSignatureConfig = SpotSignatureConfig(),
) -> DataFrame:
    """Add ``<column>_fingerprint``, and ``near_<column>``: its likeness to ``signatures``."""
    other = temp_column_name()
    added = {
        f"{text_column}_fingerprint": fingerprint(col(other)),
        f"near_{text_column}": jaccard_similarity(col("signatures"), col(other)),
    }
    return (
        with_signatures(signed, spots, text_column, other)
        .withColumns(added)
        .drop(other)
    )


def match_signatures(
    documents: DataFrame,
    threshold: float = 0.8,
    spots: SpotSignatureConfig = SpotSignatureConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Link the documents whose likeness reaches ``threshold``, missing none.

    Returns, per input row, its integer id, ``n_signatures`` and ``component_id``, the least id that
    links lead to. Texts count as in ``with_signatures``, so all empty ones are copies. A row
    without id links with nothing and has a null ``component_id``. Repeated rows are copies like
    any other. Other columns are ignored, and an empty table gives an empty result.

    Sets meet in lists by length partition and signature, which each enters only with its rarest
    signatures. A list's sets are first compared with its head. Only those that this leaves
    in different components are compared with each other, so a crowd of close copies costs one
    comparison each. Sets that have too few signatures left to reach the threshold, such as pages
    that share only a template, are never paired.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = documents.select(col(id_column).cast("long"), text_column).toDF(
        "id", "text"
    )
    digest = when(col("id").isNotNull(), unhex(md5(fingerprint(col("signatures")))))
    rows = materialize(
        with_signatures(texts, spots).select(
            "id",
            "signatures",
            expr("size(signatures) AS n_signatures"),
            digest.alias("digest"),
        )
    )
    sets = materialize(
        deduplicate_nodes(rows.withColumn("version", lit(0)), "signatures")
    )

    def components() -> DataFrame:
        entries = materialize(_build_prefix_index(sets, threshold))
        lists = summarize(
            entries, ["list"], head="min(struct(rank, node, size))", n="count(1)"
        )
        heads = lists.filter("n > 1").selectExpr(
            "list",
            "head.node AS head",
            "head.rank AS head_rank",
            "head.size AS head_size",
        )
        entries = materialize(lookup(entries, materialize(heads), "list", "inner"))
        with_head = entries.filter(_candidate_filter_sql("", "head_", threshold))
        links = _verified(
            with_head.selectExpr("node AS a", "head AS b"), sets, threshold
        )
        unsettled = _cross_component_pairs(
            entries, connected_components(links), threshold
        )
        return connected_components(links.union(_verified(unsettled, sets, threshold)))

    roots = join_with_auto_broadcast(
        sets, materialize_with_cleanup(documents.sparkSession, components), "node"
    )
    roots = materialize(
        roots.selectExpr("node.digest", "coalesce(component, node).id AS root")
    )
    return lookup(rows.drop("signatures"), roots, "digest").select(
        col("id").alias(id_column), "n_signatures", col("root").alias("component_id")
    )


def _build_prefix_index(sets: DataFrame, threshold: float) -> DataFrame:
    """The lists that each set enters, with the rank by rarity of the signature that it enters by.

    Linked sets lack a bounded number of each other's signatures, so their rarest common one comes
    within that number, plus one, in both. A set also enters the next partition's lists.
    """
    held = sets.select(
        "node",
        length_partition(col("signatures"), threshold).alias("partition"),
        explode("signatures").alias("signature"),
    )
    shared = materialize(
        summarize(held, ["signature"], holders="count(1)").filter("holders > 1")
    )
    ordered = summarize(
        lookup(held, shared, "signature"),
        ["node", "partition"],
        by_rarity="sort_array(collect_list(struct(holders, signature)))",
    )
    may_lack = f"CAST(size(by_rarity) * {1 - threshold + 1e-9:.12f} AS INT)"
    rarest = ordered.selectExpr(
        *("node", "partition", "size(by_rarity) AS size"),
        f"posexplode(slice(by_rarity, 1, {may_lack} + 1)) AS (rank, rare)",
    )
    lists = "array(xxhash64(rare.signature, partition), xxhash64(rare.signature, partition + 1))"
    shared = rarest.filter("rare.holders > 1")
    return shared.selectExpr("node", "rank", "size", f"explode({lists}) AS list")


def _candidate_filter_sql(a: str, b: str, threshold: float) -> str:
    """Whether the entries with these column prefixes can link if they share nothing rarer."""
    at_most = f"least({a}size - {a}rank, {b}size - {b}rank)"
    return (
        f"{at_most} >= ({a}size + {b}size) * {threshold / (1 + threshold) - 1e-9:.12f}"
    )


def _cross_component_pairs(
    entries: DataFrame, components: DataFrame, threshold: float
) -> DataFrame:
    """The pairs of a list that lie in different components: one is outside that of the head.

    The smaller set of a link enters early enough to link with one of its own size.
    """
    for name in ("node", "head"):
        entries = lookup(entries, components.toDF(name, "component"), name)
        entries = entries.withColumn(f"{name}_in", coalesce("component", name)).drop(
            "component"
        )
    entries = materialize(entries.filter("node <> head"))
    outside = "node_in <> head_in"
    early = _candidate_filter_sql("", "", threshold)

    def side(name: str, condition: str) -> DataFrame:
        shown = (
            f"{column} AS {name}_{column}" for column in ("node_in", "rank", "size")
        )
        return entries.filter(condition).selectExpr("list", f"node AS {name}", *shown)

    sides = [(f"{outside} AND {early}", "true"), (f"{outside} AND NOT {early}", early)]
    pairs = union_all(
        tiled_join(side("a", a), side("b", b), ["list"]) for a, b in sides
    )
    return pairs.filter(
        f"a_node_in <> b_node_in AND {_candidate_filter_sql('a_', 'b_', threshold)}"
    )


def _verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    ordered = pairs.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    opened = pairs = materialize(ordered.distinct())
    for side in "ab":
        signatures = sets.selectExpr(f"node AS {side}", f"signatures AS of_{side}")
        opened = lookup(opened, signatures, side, "inner", keys_like=pairs)
    alike = jaccard_similarity(col("of_a"), col("of_b"), threshold) >= threshold
    return materialize(opened.filter(alike).select("a", "b"))


def _uncovered_positions(anchors: Column, words: Column) -> Column:
    """The places of the words that are out of reach of the anchors at some ascending places."""

    def between(before: Column, after: Column) -> Column:
        first = before + ANTECEDENT_WINDOW + 1
        last = after - ANTECEDENT_WINDOW - 1
        return when(first <= last, sequence(first, last))

    def gaps(places: Column) -> Column:
        befores = concat(array(lit(-ANTECEDENT_WINDOW - 1)), places)
        return zip_with(
            befores, concat(places, array(size(words) + ANTECEDENT_WINDOW)), between
        )

    return flatten(array_compact(_let(anchors, gaps)))


def _take_smallest(ascending: Column) -> Column:
    chosen = F.filter(
        ascending, lambda value: value < 2**64 // UNCOVERED_WORDS_PER_SIGNATURE - 2**63
    )
    return F.slice(ascending, 1, greatest(size(chosen), lit(MIN_UNCOVERED_SIGNATURES)))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, although a lambda inside refers to it."""
    return transform(array(value), body)[0]
