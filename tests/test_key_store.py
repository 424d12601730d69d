"""The store of annotated keys, and the choice of frequency files."""

import os

import pytest
from varweave.plans import annotation
from varweave.sources import resources as R


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize(("chroms", "chosen"), [(["1"], ["p.CHR1.x.gz", "all.gz", "p.chr1.x.bgz"]), (["MT", "11"], ["all.gz", "p.chr11.x.bgz"])])
def test_files_are_chosen_by_name(spark, chroms, chosen):
    names = ["p.chr1.x.bgz", "p.chr11.x.bgz", "p.CHR1.x.gz", "all.gz", "notes.chr1.txt", "all.gz"]
    files = spark.createDataFrame([(n,) for n in names], "source_file string")
    found = R.choose_population_files(files, chroms).collect()
    assert len(found) == 4
    assert [r.source_file for r in sorted((r for r in found if r.chosen), key=lambda r: r.read_order)] == sorted(chosen, key=lambda n: (n.endswith(".bgz"), n))
    assert all(r.read_order is None for r in found if not r.chosen)
    named = files.where("source_file like '%chr%'")
    assert all(r.chosen for r in R.choose_population_files(named, ["X"]).collect()) and R.choose_population_files(named, []).count() == 2


def test_frequencies_from_chosen_files(spark, tables):
    some = annotation.annotate_gnomad(spark, tables, chosen_files=True, chroms=["1"]).where("gnomad_source_file != '.'")
    assert some.where("gnomad_source_file like '%.chr%' and gnomad_source_file not like '%.chr1.%'").isEmpty()
    every = annotation.annotate_gnomad(spark, tables)
    assert annotation.annotate_gnomad(spark, tables, chosen_files=True).exceptAll(every).isEmpty()
