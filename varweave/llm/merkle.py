"""Document fingerprints: a Merkle tree of hashes over a text's sections and paragraphs.

A section is a line of the text; a paragraph is a passage within it that ends
with a sentence, or after 64 characters where no sentence ends.  The pieces
hold every character, so equal roots mean equal texts.  Where roots differ,
only sections whose hashes differ need to be compared, down to the paragraphs
that were edited.  Only SQL functions are used.

A null text counts as empty; an empty text has a tree without sections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_SECTION = r"[^\n]*\n|[^\n]+"
_PARAGRAPH = r"[^.!?\n]{0,64}[.!?\n]+\s*|[^.!?\n]{1,64}"


def _hex(hashed: Column) -> Column:
    return F.lpad(F.hex(hashed), 16, "0")


def with_tree(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add `name`: struct(root, sections: array of struct(hash, paragraphs: array of hashes))."""
    sections = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_SECTION), F.lit(0)), lambda s: F.transform(F.regexp_extract_all(s, F.lit(_PARAGRAPH), F.lit(0)), lambda p: F.xxhash64(p)))
    hashed = F.transform(name, lambda ps: F.struct(F.xxhash64(ps).alias("hash"), ps.alias("paragraphs")))
    root = F.struct(F.sha2(F.array_join(F.transform(F.col(f"{name}.hash"), _hex), ""), 256).alias("root"), F.col(name).alias("sections"))
    return df.withColumn(name, sections).withColumn(name, hashed).withColumn(name, root)


def differing_branches(a: str, b: str) -> Column:
    """Where two trees differ: array of struct(section, paragraph), both from 0, by position in tree `a`.

    A branch whose hash occurs anywhere in the other tree is not descended into.
    """
    ours, theirs = F.col(f"{a}.sections"), F.col(f"{b}.sections")
    paragraphs = F.flatten(theirs.getField("paragraphs"))

    def within(section: Column, i: Column) -> Column:
        edited = F.filter(F.transform(section["paragraphs"], lambda p, j: F.struct(i.alias("section"), j.alias("paragraph"), p.alias("hash"))), lambda x: ~F.array_contains(paragraphs, x["hash"]))
        return F.when(F.array_contains(theirs.getField("hash"), section["hash"]), F.slice(edited, 1, 0)).otherwise(edited)

    found = F.transform(F.flatten(F.transform(ours, within)), lambda x: F.struct(x["section"], x["paragraph"]))
    return F.when(F.col(f"{a}.root") == F.col(f"{b}.root"), F.slice(found, 1, 0)).otherwise(found)


def fingerprint(tree: str) -> Column:
    """The tree as text: the root, then per section its paragraphs' short hashes.  Equal texts have equal fingerprints."""
    short = F.transform(F.col(f"{tree}.sections"), lambda s: F.array_join(F.transform(s["paragraphs"], lambda p: F.substring(_hex(p), 1, 8)), ""))
    return F.concat_ws(":", F.substring(F.col(f"{tree}.root"), 1, 32), F.array_join(short, "."))


def likeness(a: str, b: str) -> Column:
    """Share of paragraphs that two trees have in common, from 0 to 1; 1 for equal roots."""
    one, two = (F.array_distinct(F.flatten(F.col(f"{x}.sections.paragraphs"))) for x in (a, b))
    shared = 2.0 * F.size(F.array_intersect(one, two)) / (F.size(one) + F.size(two))
    return F.when(F.col(f"{a}.root") == F.col(f"{b}.root"), 1.0).otherwise(F.coalesce(shared, F.lit(0.0)))


def id_bounds(docs: DataFrame, buckets: int) -> list[int]:
    """At most `buckets` ids that cut the documents into ranges of about equal counts; the last is the largest id."""
    cuts = [(i + 1) / buckets for i in range(buckets)]
    found = docs.agg(F.percentile_approx("doc_id", cuts, 100 * buckets), F.max("doc_id")).first()
    return sorted({*(found[0] or []), found[1]} - {None})


def with_next_text(docs: DataFrame, spark: SparkSession) -> DataFrame:
    """Columns doc_id, text and next_text, the text of the document with the next smaller id (after the last: of the first).

    The ids are cut into ranges at ids that exist.  The document at a cut is
    sent to both ranges, so each range finds all its neighbours by itself, in
    one shuffle and without a global order.  Rows that share an id follow one
    another in the order of their text hashes; a row without id counts as the
    smallest of all.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    bounds = id_bounds(docs, int(spark.conf.get("spark.sql.shuffle.partitions")))
    known = F.array(*[F.lit(b).cast("long") for b in bounds]) if bounds else F.array().cast("array<bigint>")
    own = F.coalesce(F.size(F.filter(known, lambda b: b < F.col("doc_id"))), F.lit(0))
    # at the largest id: the range of the smallest ids; at another cut: the range above it
    guard = F.when(F.col("doc_id") == F.lit(bounds[-1] if bounds else None), 0).when(F.array_contains(known, F.col("doc_id")), own + 1)
    placed = docs.withColumn("places", F.array_compact(F.array(F.struct(own.alias("bucket"), F.lit(False).alias("guard")), F.when(guard.isNotNull(), F.struct(guard.alias("bucket"), F.lit(True).alias("guard"))))))
    if not bounds:  # no row has an id
        placed = docs.withColumn("places", F.array(F.struct(F.lit(0).alias("bucket"), F.lit(False).alias("guard")), F.struct(F.lit(0).alias("bucket"), F.lit(True).alias("guard"))))
    spread = placed.select("*", F.inline("places"))
    order = Window.partitionBy("bucket").orderBy("guard", F.desc_nulls_last("doc_id"), F.xxhash64("text"))
    return spread.withColumn("next_text", F.lead("text").over(order)).where("not guard").select("doc_id", "text", "next_text")


def fingerprint_edits(docs: DataFrame, spark: SparkSession) -> DataFrame:
    """Fingerprint each text, and the same text with its second half replaced by the start of the next document's text."""
    near = with_next_text(docs, spark).withColumn("n_chars", F.length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.left(F.col("text"), F.col("n_chars").cast("int") - half), F.left(F.col("next_text"), half))
    near = near.withColumn("edited", edited)
    for text, tree in (("text", "own"), ("edited", "new"), ("next_text", "next")):
        near = with_tree(near, text, tree)
    return near.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint("own").alias("fingerprint"),
        fingerprint("new").alias("edited_fingerprint"),
        likeness("own", "new").alias("near_edited"),
        likeness("own", "next").alias("near_next"),
    )
