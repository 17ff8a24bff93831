"""Building blocks of the streaming jobs: file-stream sources and idempotent,
partition-scoped writes.

A micro-batch may be replayed after a failure (Structured Streaming re-runs
the last uncommitted batch with the same id and the same rows). Every write
here is therefore keyed by the batch id and replaces, rather than appends,
what that batch wrote before; a replay leaves tables unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from marketlens.sources.tables import SCHEMAS


def read_table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of one table that land in ``folder``.

    By default the table is ``<name>.parquet``, one file or a folder of part
    files. For a landing folder, ``glob`` selects the table's files instead
    (``<name>-*.parquet`` or ``*.parquet``). The declared schema is used, so
    no file is opened to infer it.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        return reader.option("pathGlobFilter", glob).parquet(folder)
    # a pattern, as a stream's plain path has to be a folder
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def run_available(stream: DataFrame, process, checkpoint: str) -> None:
    """Run ``process(batch_df, batch_id)`` over everything available, then stop.

    Progress is kept in ``checkpoint``; a later run resumes after the last
    committed batch and replays an uncommitted one with the same id.
    """
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace exactly the partitions present in ``df``; others stay untouched."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_partitions(spark: SparkSession, path: str, schema: str, where=None) -> DataFrame:
    """Read a partitioned table (empty when it does not exist yet), optionally
    pruned to some partitions."""
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return df if where is None else df.where(where)


def distinct_values(df: DataFrame, col: str) -> list:
    """The distinct values of a low-cardinality column (dates, weeks) of a batch,
    used to prune the partitions a batch touches."""
    return [r[0] for r in df.select(col).distinct().collect()]


# --- tables whose partitions are replaced safely ---------------------------------------
#
# Each partition has two slots. A new version is written to the one that is not
# in use, and a row in the table's register then switches to it. A job that fails
# in between leaves the version in use as it was, and its next run writes the
# other slot again.

_REGISTER_SCHEMA = "part string, slot int, turn bigint"


def _in_use(spark: SparkSession, table: str) -> dict[str, tuple[int, int]]:
    """Slot in use and number of the last switch for every partition value (as text, NULL as '')."""
    register = read_partitions(spark, f"{table}-register", _REGISTER_SCHEMA)
    rows = register.groupBy("part").agg(F.max(F.struct("turn", "slot")).alias("last")).select("part", "last.*").collect()
    return {r.part: (r.slot, r.turn) for r in rows}


def _part(partition_col: str):
    return F.coalesce(F.col(partition_col).cast("string"), F.lit(""))


def read_current(spark: SparkSession, table: str, schema: str, partition_col: str, where=None) -> DataFrame:
    """The versions in use of a table written by ``replace_partitions``; empty if there is none yet."""
    slots = {part: slot for part, (slot, _) in _in_use(spark, table).items()}
    if not slots:
        return spark.createDataFrame([], schema)
    of_part = F.create_map(*[F.lit(x) for pair in slots.items() for x in pair])
    df = read_partitions(spark, table, f"{schema}, slot int", where)
    return df.where(F.col("slot") == F.try_element_at(of_part, _part(partition_col))).drop("slot")


def replace_partitions(df: DataFrame, table: str, partition_col: str, touched: list) -> None:
    """Replace the partitions ``touched`` by the rows of ``df``, which may be read from the same table.

    Files are sized by what is written: a large partition goes to several
    tasks, and small ones share a task.
    """
    spark = df.sparkSession
    before = _in_use(spark, table)
    parts = ["" if v is None else str(v) for v in touched]
    following = {p: (1 - before[p][0], before[p][1] + 1) if p in before else (0, 0) for p in parts}
    slot = F.try_element_at(F.create_map(*[F.lit(x) for p, (free, _) in following.items() for x in (p, free)]), _part(partition_col))
    overwrite_partitions(df.withColumn("slot", slot).hint("rebalance", partition_col), table, [partition_col, "slot"])
    switches = spark.createDataFrame([(p, *state) for p, state in following.items()], _REGISTER_SCHEMA)
    switches.coalesce(1).write.mode("append").parquet(f"{table}-register")


# --- inputs that were replaced ---------------------------------------------------------

_FILES_SCHEMA = "path string, length bigint, modificationTime timestamp, run bigint, generation bigint"


def state_folder(spark: SparkSession, base: str, inputs: str) -> str:
    """The folder under ``base`` for state built from the files at ``inputs``.

    The files of every run are listed there, with size and time. As long as
    files are only added, the state goes on in the same folder. When one that
    was read is changed or gone, what was summed up from it can't be taken
    back, so a new folder begins.
    """
    columns = ["path", "length", "modificationTime"]
    now = spark.read.format("binaryFile").load(inputs).select(*columns)
    listed = read_partitions(spark, f"{base}/inputs", _FILES_SCHEMA)
    run, generation = listed.agg(F.max("run"), F.max("generation")).first()
    if run is None:
        run, generation = -1, 0
    elif not listed.where(F.col("run") == run).join(now, columns, "left_anti").isEmpty():
        generation += 1
    known = now.withColumns({"run": F.lit(run + 1).cast("bigint"), "generation": F.lit(generation).cast("bigint")})
    known.write.mode("append").parquet(f"{base}/inputs")
    return f"{base}/state-{generation}"


def among(partition_col: str, values: list):
    """Whether the column holds one of the values, NULL included."""
    found = F.col(partition_col).isin([v for v in values if v is not None])
    return found | F.col(partition_col).isNull() if None in values else found


def merge_into_partitions(
    spark: SparkSession,
    table: str,
    schema: str,
    partition_col: str,
    partials: DataFrame,
    batch_id: int,
    keys: list[str],
    sums: list[str],
) -> list:
    """Fold a batch's partial sums into the touched partitions of ``table``.

    Every partition records the last batch merged into it (``last_batch``). A
    partition that already holds this batch (a replay after a failure) is left
    alone; the others are rewritten as the sums of their stored rows and the
    batch's rows per ``keys``. Structured Streaming only replays the last
    batch, so this is exactly-once, and a partition's size stays bounded by its
    distinct keys however many batches have touched it. Sums skip NULLs and
    stay NULL when every value is NULL. Returns the touched partition values.
    """
    touched = distinct_values(partials, partition_col)
    if not touched:
        return []
    stored = read_current(spark, table, schema, partition_col, among(partition_col, touched))
    done = {
        r[0]
        for r in stored.groupBy(partition_col).agg(F.max("last_batch").alias("_b"))
        .where(F.col("_b") >= batch_id).collect()
    }
    todo = [v for v in touched if v not in done]
    if todo:
        keep = among(partition_col, todo)
        rows = stored.where(keep).drop("last_batch").unionByName(partials.where(keep))
        merged = rows.groupBy(partition_col, *keys).agg(*[F.sum(c).alias(c) for c in sums])
        merged = merged.withColumn("last_batch", F.lit(batch_id).cast("bigint"))
        order = [f.split()[0] for f in schema.split(",")]
        replace_partitions(merged.select(*order), table, partition_col, todo)
    return touched
