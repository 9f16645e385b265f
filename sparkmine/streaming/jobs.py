"""Streaming jobs: tables kept current while rows arrive.

Each job reads its table as a stream of files, handles every micro-batch
with ordinary DataFrame operators, and commits the batch's result as a new
version of its target table (see ``VersionedTable``). Progress lives in the
stream checkpoint, so a stopped job restarts where it left off; a replayed
batch rebuilds the same version, so rows are neither lost nor counted twice.
When a file already read has been rewritten, the job starts afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators import itemsets
from sparkmine.operators import recommend
from sparkmine.plans import listening, load, mail
from sparkmine.session import input_fingerprint, path_exists, stable_dir, write_marker
from sparkmine.sources.tables import LOAD_READINGS_SCHEMA, ROW_POS, SCHEMAS, table_path
from sparkmine.streaming.tables import VersionedTable, current_state, read_stream, run_available


def _dirs(spark: SparkSession, data_dir: str, job: str, state_dir: str | None, streamed: str,
          *tables: str) -> tuple[str, str]:
    """Checkpoint and table folder for the stream of ``streamed``; other ``tables`` are read whole."""
    if state_dir is None:
        key = input_fingerprint(spark, *[table_path(data_dir, t) for t in tables])
        state_dir = stable_dir(spark, job, data_dir, key)
    folder = current_state(spark, state_dir, table_path(data_dir, streamed))
    return f"{folder}/checkpoint", f"{folder}/table"


def user_artist_totals_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                              files_per_batch: int | None = None) -> DataFrame:
    """Play totals per listener and canonical artist, upserted batch by batch."""
    checkpoint, table_root = _dirs(spark, data_dir, "streaming_user_artist_totals", state_dir,
                                   "plays", "alias_lines")
    aliases = listening.aliases(spark, data_dir).persist()
    table = VersionedTable(spark, table_root)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        delta = recommend.user_item_totals(recommend.resolve_aliases(
            batch.drop("_row_pos"), aliases))
        previous = table.before(batch_id)
        merged = delta if previous is None else previous.unionByName(delta)
        totals = (merged.groupBy("user_id", "artist_id")
                  .agg(F.sum("total_plays").cast("bigint").alias("total_plays"),
                       F.sum("n_rows").cast("bigint").alias("n_rows")))
        table.commit(batch_id, totals)

    plays = read_stream(spark, data_dir, "plays", SCHEMAS["plays"], files_per_batch)
    run_available(plays, upsert, checkpoint)
    return _latest(spark, table, "user_id bigint, artist_id bigint, total_plays bigint, n_rows bigint")


def load_readings_latest_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                                files_per_batch: int | None = None) -> DataFrame:
    """The latest reading per station, date and half hour, merged batch by batch."""
    checkpoint, table_root = _dirs(spark, data_dir, "streaming_load_readings_latest", state_dir, "load_readings")
    table = VersionedTable(spark, table_root)
    columns = LOAD_READINGS_SCHEMA.fieldNames()

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Rows keep their place in the table, so the order in which files arrive does not matter.
        previous = table.before(batch_id)
        incoming = batch if previous is None else previous.unionByName(batch)
        latest = incoming.groupBy(*load.READING_KEY).agg(F.max_by(F.struct(*columns, ROW_POS), ROW_POS).alias("r"))
        table.commit(batch_id, latest.select("r.*"))

    readings = read_stream(spark, data_dir, "load_readings", LOAD_READINGS_SCHEMA, files_per_batch)
    run_available(readings, merge, checkpoint)
    return _latest(spark, table, LOAD_READINGS_SCHEMA).select(*columns)


def high_load_patterns_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                              files_per_batch: int | None = None) -> DataFrame:
    """High-load condition patterns over all readings that have arrived.

    The state is the merged, weighted token baskets of the high-load readings;
    each batch adds its own, and the patterns are mined once after the last.
    """
    checkpoint, table_root = _dirs(spark, data_dir, "streaming_high_load_patterns", state_dir, "load_readings")
    baskets = VersionedTable(spark, f"{table_root}/baskets")

    def update(batch: DataFrame, batch_id: int) -> None:
        tokens = load.tokenised(load.high_load(batch)).select(F.col("tokens").alias("items"))
        delta = itemsets.compress_baskets(tokens)
        previous = baskets.before(batch_id)
        merged = delta if previous is None else previous.unionByName(delta)
        baskets.commit(batch_id, merged.groupBy("items").agg(F.sum("weight").cast("bigint").alias("weight")))

    readings = read_stream(spark, data_dir, "load_readings", LOAD_READINGS_SCHEMA, files_per_batch)
    run_available(readings, update, checkpoint)
    current = _latest(spark, baskets, "items array<string>, weight bigint")
    n = current.agg(F.sum("weight")).first()[0] or 0
    if n == 0:
        return spark.createDataFrame([], "items array<string>, size int, freq bigint, support double")
    return itemsets.frequent_itemsets(current, itemsets.min_count_for(load.TEN_PERCENT, n), n, weight="weight")


def spam_scoring_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                        files_per_batch: int | None = None,
                        training_dir: str | None = None) -> DataFrame:
    """Scores of subjects as they arrive, against a fixed count model.

    The model is trained once, on the subjects table under ``training_dir``
    (default: the streamed folder) when the job first starts, and saved with
    the stream's state; a restart scores with the saved model.
    """
    checkpoint, table_root = _dirs(spark, data_dir, "streaming_spam_scoring", state_dir, "mail_subjects")
    model_dir = checkpoint.rsplit("/", 1)[0] + "/model"
    if path_exists(spark, f"{model_dir}/_READY"):
        model = mail.CountModel.load(spark, model_dir)
    else:
        model = mail.CountModel(mail.subjects(spark, training_dir or data_dir))
        model.save(model_dir)
        write_marker(spark, f"{model_dir}/_READY")

    def score(batch: DataFrame, batch_id: int) -> None:
        scored = model.score(batch.drop("_row_pos"))
        scored.write.mode("overwrite").parquet(f"{table_root}/batch={batch_id}")

    subjects = read_stream(spark, data_dir, "mail_subjects", SCHEMAS["mail_subjects"],
                           files_per_batch)
    run_available(subjects, score, checkpoint)
    schema = "msg_id bigint, prediction string, log_score double"
    if not path_exists(spark, table_root):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(table_root).select("msg_id", "prediction", "log_score")


def _latest(spark: SparkSession, table: VersionedTable, schema) -> DataFrame:
    latest = table.latest()
    return latest if latest is not None else spark.createDataFrame([], schema)
