"""Interval join, boundary distances, genome windows and contig style on small tables built here."""
from varweave.sources.resources import transcripts


def tx_table(spark):
    # gene model rows in file form: 0-based starts, exon lists ending in a comma
    rows = [("T1", "G1", "1", "+", 99, 300, "99,199,", "150,300,"), ("T2", "G2", "1", "-", 1000, 2000, "1000,", "2000,"), ("T3", "G3", "2", "+", 0, 500, "0,", "500,")]
    raw = spark.createDataFrame(rows, "tx_name string, gene string, chrom string, strand string, tx_start long, tx_end long, exon_starts string, exon_ends string")
    return transcripts(raw)


def test_transcripts_are_one_based(spark):
    t = tx_table(spark).filter("tx_name = 'T1'").collect()[0]
    assert (t["tx_start"], t["tx_end"], t["exon_starts"], t["exon_ends"]) == (100, 300, [100, 200], [150, 300])


def tiles(spark, n_tiles=2, size=10_000):
    # a made-up contig: base at 0-based position p is "ACGT"[p % 4], lower case in tile 1
    rows = []
    for t in range(n_tiles):
        seq = "".join("ACGT"[(t * size + i) % 4] for i in range(size))
        rows.append((t, "chr1", t, seq.lower() if t == 1 else seq))
    rows.append((9, "chrM", 0, "ACGTN"))
    return spark.createDataFrame(rows, "tile_id long, chrom string, tile long, seq string")
