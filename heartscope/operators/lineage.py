"""Audit of where stored results come from.

Training stores predictions, metrics and attributions in separate steps, so a
run's results may be incomplete or belong to another run. The records that a run
was given and those that its stores hold are compared as sets. All tables are
reduced to one row per run and record in a single aggregate, without joining them.
A set's fingerprint combines its records' hashes in any order, so the run that
foreign records came from is found among the runs, not among their records.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heartscope.operators.joins import broadcast_if_small
from heartscope.session import cut_lineage

RUN = "model_run_id"
#: Model types whose runs are always explained.
EXPLAINED = ("logistic_regression", "random_forest")


def fingerprint(member: Column) -> Column:
    """Size and two 64-bit hashes of the set of records for which ``member`` is true; equal sets agree, in any order."""
    return F.struct(F.count_if(member).alias("n"), *[
        F.bit_xor(F.when(member, F.xxhash64(F.lit(seed), "record_id"))).alias(f"h{seed}") for seed in (1, 2)])


def run_lineage_audit(runs: DataFrame, given: DataFrame, stores: dict[str, DataFrame]) -> DataFrame:
    """Runs and stores with missing or foreign records: given_records, missing_records, foreign_records, source_run_id.

    ``given`` and each store have model_run_id and record_id; repeated rows count
    once. ``source_run_id`` is the run that was given exactly the store's records,
    the smallest if several were; it is null without foreign records. A store named
    ``attributions`` may lack a whole run of a type that is not always explained.
    """
    tables = {"given": given, **stores}
    rows = reduce(DataFrame.unionByName, [
        df.select(RUN, "record_id", *[F.lit(name == at).alias(at) for at in tables]) for name, df in tables.items()])
    records = rows.groupBy(RUN, "record_id").agg(*[F.bool_or(name).alias(name) for name in tables])
    sets = records.groupBy(RUN).agg(
        fingerprint(F.col("given")).alias("given_set"),
        F.array(*[F.struct(F.lit(s).alias("store"), fingerprint(F.col(s)).alias("held"),
                           F.count_if(F.col("given") & ~F.col(s)).alias("missing_records"),
                           F.count_if(F.col(s) & ~F.col("given")).alias("foreign_records")) for s in stores]).alias("stores"))
    sets = cut_lineage(sets)  # a row per run, read twice
    sources = sets.filter("given_set.n > 0").groupBy(F.col("given_set").alias("held")).agg(F.min(RUN).alias("source"))
    audited = (sets.select(RUN, F.col("given_set.n").alias("given_records"), F.inline("stores"))
               .filter("missing_records > 0 or foreign_records > 0").join(broadcast_if_small(runs.select(RUN, "model_type")), RUN))
    unexplained = (F.col("store") == "attributions") & (F.col("held.n") == 0) & ~F.coalesce(
        F.col("model_type").isin(*EXPLAINED), F.lit(False))
    return audited.filter(~unexplained).join(sources, "held", "left").select(
        RUN, "store", "given_records", "missing_records", "foreign_records",
        F.when(F.col("foreign_records") > 0, F.col("source")).alias("source_run_id"))
