"""VCF INFO parsing as whole-column expressions.

INFO is `KEY=VALUE;FLAG;...`.  Empty tokens are dropped, a token splits at its
first '=', a bare token is a flag (null value), keys are case-sensitive and
the last occurrence of a repeated key wins.  Spark's `str_to_map` rejects
repeated keys, so the entries are de-duplicated before the map is built.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from varweave.functions.text import col_, strip, strip_or_null


def info_entries(info: Column | str) -> Column:
    """array<struct<key, value>> in INFO order, repeats kept."""
    tokens = F.filter(F.split(col_(info), ";", -1), lambda t: t != "")
    return F.transform(
        tokens,
        lambda t: F.struct(
            F.substring_index(t, "=", 1).alias("key"),
            F.when(F.instr(t, "=") > 0, F.substr(t, F.instr(t, "=") + 1)).alias("value"),
        ),
    )


def last_entries(entries: Column) -> Column:
    """Keep, for every key, only its last entry; survivors keep their order.

    A single fold over the reversed entries that remembers the keys already
    seen, so each row's entries are split and scanned once.
    """
    start = F.struct(
        F.array().cast("array<string>").alias("k"),
        F.array().cast("array<struct<key:string,value:string>>").alias("e"),
    )

    def step(acc: Column, x: Column) -> Column:
        return F.when(F.array_contains(acc["k"], x["key"]), acc).otherwise(
            F.struct(F.concat(acc["k"], F.array(x["key"])).alias("k"), F.concat(acc["e"], F.array(x)).alias("e"))
        )

    return F.aggregate(F.reverse(entries), start, step, lambda acc: F.reverse(acc["e"]))

def info_map(info: Column | str) -> Column:
    """map<string,string> of INFO; a flag maps to null; last repeat wins."""
    return F.map_from_entries(last_entries(info_entries(info)))


def geneinfo_symbols(geneinfo: Column | str, upper: bool = True) -> Column:
    """Symbols of a GENEINFO value `SYM:id|SYM:id`: text before ':' of each non-empty token.

    Stripped (and upper-cased when asked), distinct in first-seen order; null
    GENEINFO gives an empty array.
    """
    toks = F.filter(F.split(F.coalesce(col_(geneinfo), F.lit("")), r"\|", -1), lambda t: t != "")
    sym = F.transform(toks, lambda t: strip(F.substring_index(t, ":", 1)))
    if upper:
        sym = F.transform(sym, lambda s: F.upper(s))
    return F.array_distinct(sym)


def field_entries(info: Column | str, keys: list[str]) -> Column:
    """INFO entries of the listed keys only, the last occurrence of each winning."""
    wanted = F.array(*[F.lit(k) for k in keys])
    picked = F.filter(info_entries(info), lambda e: F.array_contains(wanted, e["key"]))
    return last_entries(picked)


def field_map(info: Column | str, keys: list[str], value=None) -> Column:
    """map<key, value> of the listed INFO keys; `value` (a one-argument Column function) is applied to
    each raw value once, inside one lambda, so the expression stays small however many keys are read."""
    entries = field_entries(info, keys)
    if value is not None:
        entries = F.transform(entries, lambda e: F.struct(e["key"].alias("key"), value(e["value"]).alias("value")))
    return F.map_from_entries(entries)


def flag_or_text(v: Column) -> Column:
    """Reported text of a raw INFO value: a flag gives 'True'; stripped; empty gives '.'."""
    return F.when(v.isNull(), F.lit("True")).otherwise(F.coalesce(strip_or_null(v), F.lit(".")))


def per_allele_text(alt_index: Column, n_alts: Column):
    """Value function for `field_map`: the value of one allele.

    A comma list with one item per ALT gives the stripped item of this
    allele; any other value is kept whole (stripped).  A flag gives 'TRUE';
    an empty value gives '.'.
    """

    def pick(v: Column) -> Column:
        text = strip(v)
        items = F.split(text, ",", -1)
        chosen = F.when(
            F.instr(text, ",") > 0, F.when(F.size(items) == n_alts, strip(F.get(items, alt_index))).otherwise(text)
        ).otherwise(text)
        return F.when(v.isNull(), F.lit("TRUE")).when(chosen == "", F.lit(".")).otherwise(chosen)

    return pick
