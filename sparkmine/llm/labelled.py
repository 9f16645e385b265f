"""Bounded samples of labelled texts for fitting small classifiers.

Each class contributes at most ``per_class`` documents, those with the lowest
keyed hash of their id: the choice is even over the corpus, the same on every
run, and cheap (two bounded top-n searches over the label table).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, per_class: int,
                    use: Column | None = None, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id, label, fold, text``: the sampled documents; every fifth is fold 1, the others 0.

    Labels other than 0 and 1 are ignored, and so are rows for which ``use`` is
    not true. The chosen ids are at most ``2 * per_class`` rows, which bounds
    the broadcast that picks their texts from the documents.
    """
    order = F.xxhash64(F.lit("sample"), F.col("doc_id"))
    known = labels.select(F.col(id_col).cast("long").alias("doc_id"),
                          F.col(label_col).cast("int").alias("label"))
    known = known.filter(F.col("doc_id").isNotNull() & (F.lit(True) if use is None else use))
    chosen = None
    for value in (0, 1):
        part = known.filter(F.col("label") == value).orderBy(order, "doc_id").limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    chosen = chosen.dropDuplicates(["doc_id"]).withColumn(
        "fold", (F.pmod(F.xxhash64(F.lit("fold"), F.col("doc_id")), F.lit(5)) == 0).cast("int"))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "fold", "text")
