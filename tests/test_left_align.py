"""Shortest, leftmost spellings, compared with a search over all spellings of a change on small made-up contigs."""

import random

from pyspark.sql import functions as F

from varweave.operators import left_align as L

KEYS = "chrom string, pos long, ref string, alt string"


def applied(contig, pos, ref, alt):
    assert contig[pos - 1 : pos - 1 + len(ref)] == ref
    return contig[: pos - 1] + alt + contig[pos - 1 + len(ref) :]


def best_spelling(contig, pos, ref, alt):
    target, found = applied(contig, pos, ref, alt), []
    for start in range(len(contig)):
        for n in range(1, len(contig) - start + 1):
            m = n + len(target) - len(contig)
            if m > 0 and contig[:start] + target[start : start + m] + contig[start + n :] == target:
                found.append((n + m, start + 1, contig[start : start + n], target[start : start + m]))
    return min(found)[1:]


def tiles_of(spark, contigs, size):
    rows = [(name, i // size, seq[i : i + size]) for name, seq in contigs.items() for i in range(0, len(seq), size)]
    return spark.createDataFrame(rows, "chrom string, tile long, seq string")


def test_all_kinds_of_changes(spark, monkeypatch):
    monkeypatch.setattr(L, "FIRST_REACH", 2)  # repeats then take several turns
    monkeypatch.setattr(L, "GROWTH", 2)
    pick = random.Random(3)
    contigs = {"chr1": "GCACAT", "chr2": "A" * 15 + "C" + "AC" * 8, "chr3": "".join(pick.choices("AC", k=30)), "chr4": "NNNNNNNNNNACGT"}
    keys = {("1", 3, "ACA", "A"), ("1", 2, "CAC", "CAT"), ("2", 15, "AC", "A"), ("4", 9, "NN", "N"), ("2", 1, "AA", "A"), ("2", 1, "A", "CA")}
    for chrom in "1234":
        contig = contigs["chr" + chrom]
        for _ in range(60):
            start = pick.randrange(len(contig))
            ref = contig[start : start + pick.randint(1, 5)]
            alt = "".join(pick.choices("AC", k=pick.randint(1, 5)))
            if ref != alt:
                keys.add((chrom, start + 1, ref, alt))
    left_out = [("1", 1, "T", "A"), ("1", 1, "G", "G"), ("1", 1, "G", "<DEL>"), ("9", 1, "G", "A"), ("1", 6, "TT", "T")]
    tiles = tiles_of(spark, {name: seq.lower() for name, seq in contigs.items()}, 7)
    found = L.left_align(spark.createDataFrame([*keys, *left_out], KEYS), tiles, tile_size=7).collect()
    assert len(found) == len(keys)
    for r in found:
        assert (r.norm_pos, r.norm_ref, r.norm_alt) == best_spelling(contigs["chr" + r.chrom], r.pos, r.ref, r.alt), r
    again = L.left_align(spark.createDataFrame({(r.chrom, r.norm_pos, r.norm_ref, r.norm_alt) for r in found}, KEYS), tiles, tile_size=7)
    assert again.where("pos != norm_pos or ref != norm_ref or alt != norm_alt").count() == 0
    assert {(r.norm_pos, r.norm_ref, r.norm_alt) for r in found if (r.chrom, r.pos, r.ref) == ("1", 3, "ACA") and r.alt == "A"} == {(1, "GCA", "G")}


def test_no_keys(spark):
    assert L.left_align(spark.createDataFrame([], KEYS), tiles_of(spark, {"chr1": "ACGT"}, 7), tile_size=7).count() == 0


def test_each_key_is_derived_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(pos):
        read.add(1)
        return pos

    keys = spark.createDataFrame([("1", 2, "C", "A"), ("1", 3, "ACA", "A")], KEYS).withColumn("pos", counted("pos")).distinct()
    found = L.left_align(keys, tiles_of(spark, {"chr1": "GCACAT"}, 7), tile_size=7).collect()
    assert read.value == 2
    assert {(r.norm_pos, r.norm_ref, r.norm_alt) for r in found} == {(2, "C", "A"), (1, "GCA", "G")}
