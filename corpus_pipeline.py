"""From raw documents to packed training sequences, stage by stage.

Toxic documents go first, then all but one of each group of near-duplicates.
Personal data in what remains is replaced, the sources are mixed to their
target weights, and the mix is packed into training windows. Each stage's
result is written as Parquet and read again by the next one, so a stopped run
loses one stage at most and no stage is computed twice.

A stage takes ``(spark, docs, data_dir)``; ``docs`` has the columns of the
``documents`` table, and so has the result of every stage but the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.mixing import mixed_documents
from sparkmine.llm.near_duplicates import near_duplicate_components
from sparkmine.llm.packing import pack_documents
from sparkmine.llm.surrogates import replace_personal_data
from sparkmine.llm.tokens import tokenizer_path
from sparkmine.llm.toxicity import fit_toxicity
from sparkmine.session import new_run_dir
from sparkmine.sources.tables import table_path


#: Names a row by its id and text, so that rows sharing an id are judged apart.
ROW_KEY = "_row_key"


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn(ROW_KEY, F.xxhash64("doc_id", "text"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    keyed = _keyed(docs)
    scored = fit_toxicity(docs, labels).score(keyed, id_col=ROW_KEY)
    rejected = scored.filter("predicted = 1").select(F.col("doc_id").alias(ROW_KEY))
    return keyed.join(rejected, ROW_KEY, "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles.

    Of rows equal in id and text one stays; texts without words are no duplicates.
    """
    keyed = _keyed(docs)
    dropped = (near_duplicate_components(keyed, id_col=ROW_KEY).filter("not kept")
               .select(F.col("doc_id").alias(ROW_KEY)))
    left = keyed.join(dropped, ROW_KEY, "left_anti")
    # Only rows that occur more than once are shuffled to keep one of each.
    repeated = keyed.groupBy(ROW_KEY).count().filter("count > 1").select(ROW_KEY)
    once = left.join(repeated, ROW_KEY, "left_anti")
    several = left.join(repeated, ROW_KEY, "left_semi").dropDuplicates([ROW_KEY])
    return once.unionByName(several).select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data and secrets."""
    replaced = replace_personal_data(docs, key="corpus", count_col="_n_replaced").select(*docs.columns)
    return replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the mix, each as often as its source's target asks for."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each document's token ids lie in the training windows."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("source mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the last one's result."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = new_run_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
