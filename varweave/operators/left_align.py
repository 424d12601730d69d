"""One spelling per change: variant keys with the shortest alleles at the lowest position.

An inserted or deleted run of bases inside a repeat can be written at several
positions.  Alleles are first cut to what they change; a pure insertion or
deletion then moves left for as long as the genome repeats it.  Each turn reads
a longer stretch of genome, for the few changes that are still moving only, so
the number of turns grows with the logarithm of the longest repeat.
"""

from __future__ import annotations

import sys
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from varweave.functions.keys import genome_contig
from varweave.operators.genome import TILE_SIZE, genome_ref, range_sequence
from varweave.session import materialize

KEY = ["chrom", "pos", "ref", "alt"]
NORMALIZED = ["norm_pos", "norm_ref", "norm_alt"]
#: Bases read before a change in the first turn, and how much longer the stretch gets with each turn.
FIRST_REACH, GROWTH = 100, 8


def _shared_start(a: str, b: str) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def trimmed(ref: str, alt: str) -> tuple[int, str, str, str | None]:
    """What two alleles change: bases left out in front, both alleles without shared ends, and the base after them if known."""
    behind = _shared_start(ref[::-1], alt[::-1])
    after = ref[len(ref) - behind] if behind else None
    ref, alt = ref[: len(ref) - behind], alt[: len(alt) - behind]
    front = _shared_start(ref, alt)
    return front, ref[front:], alt[front:], after


def moved_left(before: str, run: str) -> tuple[int, str, str | None, str | None]:
    """How far a run of bases moves into the bases before it, the run as it reads there, and the bases in front of and after it."""
    bases = np.frombuffer((before + run).encode(), np.uint8)
    differ = np.flatnonzero(bases[: len(before)] != bases[len(run) :])
    start = int(differ[-1]) + 1 if len(differ) else 0
    whole = before + run
    return len(before) - start, whole[start : start + len(run)], before[start - 1] if start else None, whole[len(run)]


@F.pandas_udf(StructType().add("front", "integer").add("ref", "string").add("alt", "string").add("after", "string"))
def _trim(ref: pd.Series, alt: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([trimmed(r, a) for r, a in zip(ref, alt, strict=True)], columns=["front", "ref", "alt", "after"])


@F.pandas_udf(StructType().add("steps", "integer").add("run", "string").add("front", "string").add("after", "string"))
def _move(before: pd.Series, run: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([moved_left(b, r) for b, r in zip(before, run, strict=True)], columns=["steps", "run", "front", "after"])


def _spelled(changes: DataFrame) -> DataFrame:
    """Insertions and deletions at their final place `_at`, written with the base in front or, at a contig's start, the one after."""
    long = F.when(F.col("_front").isNotNull(), F.concat("_front", "_run")).otherwise(F.concat("_run", "_after"))
    short = F.coalesce("_front", "_after")
    return changes.select(
        *KEY,
        F.when(F.col("_front").isNotNull(), F.col("_at") - 1).otherwise(F.col("_at")).alias("norm_pos"),
        F.when(F.col("_deletes"), long).otherwise(short).alias("norm_ref"),
        F.when(F.col("_deletes"), short).otherwise(long).alias("norm_alt"),
    )


def left_align(keys: DataFrame, tiles: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Distinct keys (chrom, pos, ref, alt) with norm_pos, norm_ref and norm_alt, the same change's shortest, leftmost spelling.

    Keys that change nothing, hold other letters than A, C, G, T and N, or
    whose ref is not what the genome has there are left out.
    """
    # ship this module's code with the tasks, so executors need not have the package installed
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    # stored, as the lookup reads them twice and their rows may be costly to parse
    plain = materialize(keys.select(*KEY).where((F.col("ref") != F.col("alt")) & F.col("ref").rlike("^[ACGTN]+$") & F.col("alt").rlike("^[ACGTN]+$")), "plain-keys")
    known = materialize(genome_ref(plain, tiles, tile_size).where("genome_ref = ref").drop("genome_ref"), "known-keys")
    single = (F.length("ref") == 1) & (F.length("alt") == 1)
    cut = materialize(known.where(~single).withColumn("_cut", _trim("ref", "alt")), "trimmed")
    at = F.col("pos") + F.col("_cut.front")
    replaced = (F.col("_cut.ref") != "") & (F.col("_cut.alt") != "")
    done = [
        known.where(single).select(*KEY, F.col("pos").alias("norm_pos"), F.col("ref").alias("norm_ref"), F.col("alt").alias("norm_alt")),
        cut.where(replaced).select(*KEY, at.alias("norm_pos"), F.col("_cut.ref").alias("norm_ref"), F.col("_cut.alt").alias("norm_alt")),
    ]
    changes = cut.where(~replaced).select(
        *KEY, at.alias("_at"), (F.col("_cut.alt") == "").alias("_deletes"), F.concat("_cut.ref", "_cut.alt").alias("_run"),
        F.lit(None).cast("string").alias("_front"), F.col("_cut.after").alias("_after"),
    )
    reach = FIRST_REACH
    while True:
        settled = F.col("_front").isNotNull() | (F.col("_at") == 1)
        done.append(_spelled(changes.where(settled)))
        moving = changes.where(~settled)
        if moving.isEmpty():
            return reduce(DataFrame.unionByName, done)
        ranges = moving.select(
            "*", genome_contig(F.col("chrom")).alias("_contig"),
            F.greatest(F.lit(1), F.col("_at") - reach).alias("_start"), (F.col("_at") - 1).alias("_end"),
        )
        moves = range_sequence(ranges, tiles, tile_size).withColumn("_move", _move("seq", "_run"))
        changes = materialize(
            moves.select(*KEY, (F.col("_at") - F.col("_move.steps")).alias("_at"), "_deletes", F.col("_move.run").alias("_run"), F.col("_move.front").alias("_front"), F.col("_move.after").alias("_after")),
            "moved",
        )
        reach *= GROWTH
