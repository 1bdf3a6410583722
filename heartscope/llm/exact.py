"""Exact duplicates by distributed radix splitting of the texts, most significant bytes first.

All documents start in one group. Each pass reads the next bytes of every
text still undecided, a digit, and splits the groups by it: documents stay
together only while all their bytes so far are equal. A document is decided
when it is alone in its group or when its group's texts have ended; then the
group holds equal texts and nothing else, without any digest. Digits grow from
pass to pass, so the number of passes follows the logarithm of the longest
text, and only texts that still share their start with another are carried on.

Group sizes come from a map-side combined aggregate and reach the documents by
a join, in which Spark splits a hot group over tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heartscope.llm.common import SPACES, pinned

#: More than the bytes of any text value.
REST = 2**31 - 1


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     first_digit: int = 256, growth: int = 8) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after each run of ASCII white space becomes
    one space. The smallest id of a group stays; null ids count as largest. A
    null text counts as empty, so null and empty texts form one group. Rows that
    repeat the kept id and its text are all marked as kept. An empty table gives
    an empty result; other columns are ignored. The digest is only reported.
    """
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), SPACES, " ").cast("binary")
    undecided = docs.select(F.col(id_col).alias("doc_id"), F.lit(0).cast("long").alias("group"), text.alias("rest"))
    undecided = undecided.withColumn("text_sha256", F.sha2("rest", 256))
    width, decided = first_digit, []
    while True:
        split = undecided.select("doc_id", "text_sha256", "group", F.substring("rest", 1, width).alias("digit"),
                                 F.substring("rest", width + 1, REST).alias("rest"))
        # Numbered once and kept, so that a lost executor cannot renumber groups.
        shared = pinned(split.groupBy("group", "digit")
                        .agg(F.count(F.lit(1)).alias("group_size"),
                             F.min(F.struct(F.col("doc_id").isNull(), "doc_id")).alias("first"))
                        .filter("group_size > 1")
                        .select("group", "digit", "group_size", F.col("first.doc_id").alias("keep_id"),
                                F.monotonically_increasing_id().alias("next_group")))
        single = F.col("group_size").isNull()
        ended = single | (F.length("digit") < width)
        step = pinned(split.join(shared, ["group", "digit"], "left").select(
            "doc_id", "text_sha256", "next_group", ended.alias("ended"),
            F.when(single, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            F.when(~ended, F.col("rest")).alias("rest")))
        decided.append(step.filter("ended").select(
            "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256"))
        undecided = step.filter("not ended").select("doc_id", F.col("next_group").alias("group"), "rest",
                                                    "text_sha256")
        if undecided.isEmpty():
            return reduce(DataFrame.unionByName, decided)
        width *= growth
