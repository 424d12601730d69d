"""A growing store of annotated variant keys.

Most variants of a new sample were seen before.  The store keeps what the
resources say of each key, so that a delivery looks up only keys that no earlier
one had, and one without new keys reads no resource at all.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varweave.functions.keys import KEY
from varweave.operators import annotate as A
from varweave.operators.key_filter import near_keys
from varweave.session import materialize
from varweave.sinks.tables import add_part, read_parts
from varweave.sources import resources as R

_SIGNIFICANCE = A.CLINVAR_COLUMNS.index("clinvar_clnsig")


def look_up_keys(keys: DataFrame, resources: dict[str, DataFrame]) -> DataFrame:
    """What the large resources (tables by source) say of each key, whatever gene a row with that key names.

    clnsig holds the different clinical significances of the key's records, in order.
    """
    rows = keys.select(*[F.col(c).alias(f"_{c}") for c in KEY], F.col("ref").alias("_sref"), F.col("alt").alias("_salt"))
    near = near_keys(keys)
    keyed = {source: R.KEYED_ROWS[source](table) for source, table in resources.items() if source in R.KEYED_ROWS}
    records = A.assertions_by_key(keys, keyed["clinvar"], near)
    significances = F.filter(F.transform("records", lambda r: F.get(r["values"], _SIGNIFICANCE)), lambda v: v != ".")
    hits = [
        A.revel_hits(rows, keyed["revel"], near),
        A.am_hits(rows, keyed["alphamissense"], near),
        records.select(*KEY, F.array_sort(F.array_distinct(significances)).alias("clnsig")),
        A.gnomad_hits(rows, keyed["gnomad"], near, fields=["AF"]).select(*KEY, "gnomad_af"),
        A.splice_hits(rows, keyed["splice"], near).withColumnsRenamed(dict(zip(A.SPLICE_KEY, KEY))),
    ]
    found = keys.select(*KEY)
    for table in hits:
        found = found.join(table, KEY, "left")
    none = F.array().cast("array<string>")
    return found.withColumns({"clnsig": F.coalesce("clnsig", none), "gnomad_af": F.coalesce("gnomad_af", F.lit("."))})


def deliver(keys: DataFrame, store: str, delivery: int, resources: Callable[[], dict[str, DataFrame]]) -> DataFrame:
    """Add the keys that the store (a folder) lacks, marked with the delivery's number, and return the whole store.

    Keys with a null or empty part are left out.  Delivering the same keys again
    changes nothing.  `resources` is called only if there are new keys.
    """
    spark = keys.sparkSession
    complete = keys.where(F.col("pos").isNotNull() & (F.col("chrom") != "") & (F.col("ref") != "") & (F.col("alt") != ""))
    known = read_parts(spark, store)
    new = complete.select(*KEY).distinct()
    new = materialize(new if known is None else new.join(known.select(*KEY), KEY, "left_anti"), "new-keys")
    if known is None or not new.isEmpty():
        add_part(look_up_keys(new, resources()).withColumn("delivery", F.lit(delivery)), store)
    return read_parts(spark, store)
