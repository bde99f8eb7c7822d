"""Document fingerprints from spots: the content words that follow common ones.

Wherever a text has a common word ("the", "und", "que"), the next content words form a chain, and the
set of a text's chains is its fingerprint. Prose has such spots everywhere, menus and lists hardly any, so
what counts is the running text. All of it is done with Spark's own functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.ordered import next_within_key
from recordflow.storage import stored

# Common words of English, German, French and Spanish.
COMMON_WORDS = """
the of and to a in is for that it with was on by as this be are at from or an not but have has had his her they which were their
der die und den von zu das mit sich des auf für nicht ist im dem ein eine als er es auch an werden aus hat dass sie nach wird bei
de la le et les du que une est pour qui dans par sur au pas avec ce il se plus son aux ne ou mais
el en y los las del con un por no su para lo al como más o pero sus si sobre
""".split()
#: Content words in a chain.
CHAIN = 3
# Stands for a common word once its place is all that matters; no text has it after white space is set.
_SPOT = "\x01"


def _any_of(words: list[str]) -> str:
    """A pattern for the words as a tree of their letters, so that one that fits none fails early."""
    tree: dict = {}
    for word in words:
        node = tree
        for letter in word:
            node = node.setdefault(letter, {})
        node[""] = {}

    def write(node: dict) -> str:
        branches = [letter + write(below) for letter, below in node.items() if letter]
        return f"(?:{'|'.join(branches)}){'?' if '' in node else ''}" if branches else ""

    return write(tree)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.get(F.transform(F.array(value), use), 0)


def spots(text: Column, chain: int = CHAIN, common: list[str] = COMMON_WORDS) -> Column:
    """The fingerprint of a text: the sorted hashes of its distinct chains.

    Words are runs of letters and digits in lower case. Common words within a chain are passed over.
    A text without a full chain has its whole sequence of words as the only one; one without words has an
    empty fingerprint. Null gives null.
    """
    follow = " ".join(["[^ ]+"] * chain)

    def of_words(words: Column) -> Column:
        marked = F.regexp_replace(words, f" {_any_of(common)}(?= )", _SPOT)
        chains = F.regexp_extract_all(marked, F.lit(f"{_SPOT}(?= ({follow}))"), F.lit(1))
        whole = F.when(words == " ", F.array().cast("array<string>")).otherwise(F.array(words))
        found = _let(chains, lambda c: F.when(F.size(c) > 0, c).otherwise(whole))
        return F.sort_array(F.array_distinct(F.transform(found, lambda c: F.hash(F.translate(c, _SPOT, "")))))

    # One space before, between and after words.
    plain = F.regexp_replace(F.concat(F.lit(" "), F.lower(text), F.lit(" ")), r"[^\p{L}\p{N}]+", " ")
    return F.when(text.isNotNull(), _let(plain, of_words))


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """The Jaccard similarity of two fingerprints, 1 for two empty ones.

    It cannot exceed the smaller size over the larger: where that is under ``at_least``, or one is
    empty, the sets are not compared and the result is 0.
    """
    less, more = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    compared = _let(common, lambda n: n / (less + more - n))
    return F.when(more == 0, 1.0).when((less == 0) | (less < more * at_least), 0.0).otherwise(compared)


def similar_texts(sets: DataFrame, at_least: float = 0.75) -> DataFrame:
    """Pairs of fingerprints with a likeness of ``at_least`` or more: ``a``, ``b`` (the greater id) and
    ``likeness``. ``sets`` has each ``id`` once with its ``spots``; empty ones are like nothing here.

    Fingerprints are dealt into classes by their size, so wide that two alike ones are in the same or in
    neighbouring classes. Within a class they meet by their rarest chains only: of two alike sets, each
    has a common chain among the first ``(1 - at_least)`` of its own, rarest first. Pairs whose sizes
    rule out enough in common are dropped before the sets are compared.
    """
    sets = sets.filter(F.size("spots") > 0).select("id", "spots", F.size("spots").alias("size"))
    chains = sets.select("id", "size", F.explode("spots").alias("chain"))
    often = chains.groupBy("chain").agg(F.count("*").alias("n")).filter("n > 1")
    # A chain that nothing else has finds nothing, but it takes a place among the rarest.
    ranked = chains.join(often, "chain", "left").withColumn("n", F.coalesce("n", F.lit(1)))
    rarest = ranked.groupBy("id", "size").agg(F.sort_array(F.collect_list(F.struct("n", "chain"))).alias("ranked"))
    reach = F.col("size") - F.ceil(F.col("size") * at_least - 1e-9).cast("int") + 1
    rarest = rarest.select("id", "size", F.explode(F.slice("ranked", F.lit(1), reach)).alias("c")).filter("c.n > 1")
    rarest = rarest.select("id", "size", F.col("c.chain").alias("chain"), F.floor(F.log("size") / -math.log(at_least) + 1e-9).alias("class"))
    smaller = rarest.select(F.col("id").alias("a"), F.col("size").alias("size_a"), "chain", F.explode(F.array("class", F.col("class") + 1)).alias("class"))
    larger = rarest.select(F.col("id").alias("b"), F.col("size").alias("size_b"), "chain", "class")
    reached = (F.col("size_a") >= F.col("size_b") * at_least - 1e-9) & ((F.col("size_a") < F.col("size_b")) | (F.col("size_a") == F.col("size_b")) & (F.col("a") < F.col("b")))
    pairs = smaller.join(larger, ["chain", "class"]).filter(reached).select("a", "b").distinct()
    spots_of = lambda c: sets.select(F.col("id").alias(c), F.col("spots").alias(f"spots_{c}"))
    compared = pairs.join(spots_of("a"), "a").join(spots_of("b"), "b")
    compared = compared.withColumn("likeness", likeness(F.col("spots_a"), F.col("spots_b"), at_least)).filter(F.col("likeness") >= at_least)
    return compared.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "likeness")


def next_in_order(ids: DataFrame) -> DataFrame:
    """Each ``doc_id`` with the next lower one as ``next_id``, the lowest with the highest."""
    linked = next_within_key(ids.select("doc_id", F.lit(0).alias("all")), ["all"], ["doc_id"], ["doc_id"])
    lowest = ids.agg(F.min("doc_id").alias("lowest"))
    return linked.crossJoin(lowest).select(F.coalesce("next_doc_id", "lowest").alias("doc_id"), F.col("doc_id").alias("next_id"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprints of every document and of an edited copy, and how alike they are.

    In the copy, the last third of the characters is replaced by as many from the beginning of the next
    document, in descending order of ids. ``near_edited`` is the likeness to that copy, ``near_next``
    that to the next document. A null text counts as empty.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sets = stored(docs.select("doc_id", F.length("text").alias("n_chars"), spots(F.col("text")).alias("spots")), "fingerprints")
    links = next_in_order(sets).join(sets.select("doc_id", (F.col("n_chars") / 3).cast("int").alias("third")), "doc_id")
    # Texts and fingerprints take part twice under the same names, so Spark deals them out only once.
    own, following = (docs.alias("text").join(sets.alias("set"), F.col("text.doc_id") == F.col("set.doc_id")) for _ in range(2))
    following = links.join(following, F.col("next_id") == F.col("text.doc_id")).select(
        links.doc_id, "third", F.substring(F.col("text.text"), F.lit(1), F.col("third")).alias("beginning"), F.col("set.spots").alias("next_spots")
    )
    edited = F.concat(F.substring(F.col("text.text"), F.lit(1), F.col("n_chars") - F.col("third")), F.col("beginning"))
    rows = own.join(following.alias("next"), F.col("text.doc_id") == F.col("next.doc_id")).select(
        "text.doc_id", "n_chars", "set.spots", "next_spots", edited.alias("edited")
    )
    rows = rows.select("*", spots(F.col("edited")).alias("edited_spots"))
    written = lambda c: F.array_join(F.col(c).cast("array<string>"), " ")
    return rows.select(
        "doc_id",
        F.col("n_chars").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        written("spots").alias("fingerprint"),
        written("edited_spots").alias("edited_fingerprint"),
        likeness(F.col("spots"), F.col("edited_spots")).alias("near_edited"),
        likeness(F.col("spots"), F.col("next_spots")).alias("near_next"),
    )
