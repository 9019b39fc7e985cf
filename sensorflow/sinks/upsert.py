"""Upserts keyed by sensor id: the relational table and the key-value hash.

The state both targets converge to is "the last-arriving value per key"
(``rolling.latest_per_key``) laid over what the target held before.  The
``merge_*`` functions compute that resulting state as a DataFrame; the
writers apply one micro-batch to a live target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.text import double_text
from sensorflow.operators.rolling import latest_per_key

HASH_NAME = "sensor_temp"


def merge_table(current: DataFrame, readings: DataFrame, key: str = "id", value: str = "temperature",
                column: str = "temp") -> DataFrame:
    """Table after applying ``readings`` in seq order by update-else-insert on ``key``.

    Keys with readings carry their last-arriving value; other rows are kept
    as they were.  Running it again on its own output changes nothing.
    """
    latest = latest_per_key(readings, key=key, fields=("seq", value)).select(
        F.col(key).alias("_k"), F.col(value).alias("_new"))
    joined = current.join(latest, current[key] == latest["_k"], "full_outer")
    return joined.select(F.coalesce(F.col(key), F.col("_k")).alias(key),
                         F.when(F.col("_k").isNotNull(), F.col("_new")).otherwise(F.col(column)).alias(column))


def merge_hash(current: DataFrame, readings: DataFrame, hash_name: str = HASH_NAME) -> DataFrame:
    """Key-value entries after setting field ``id`` of hash ``hash_name`` to each reading's
    temperature text, in seq order; other hashes and untouched fields stay as they were."""
    latest = latest_per_key(readings, fields=("seq", "temperature")).select(
        F.lit(hash_name).alias("_key"), F.col("id").alias("_field"),
        double_text(F.col("temperature")).alias("_value"))
    cond = (current["key"] == latest["_key"]) & (current["field"] == latest["_field"])
    joined = current.join(latest, cond, "full_outer")
    return joined.select(F.coalesce("key", "_key").alias("key"), F.coalesce("field", "_field").alias("field"),
                         F.when(F.col("_key").isNotNull(), F.col("_value")).otherwise(F.col("value")).alias("value"))


def jdbc_upsert_batch(batch: DataFrame, url: str, table: str, properties: dict[str, str],
                      key: str = "id", value: str = "temperature", column: str = "temp",
                      merge_sql: str | None = None) -> None:
    """Apply one micro-batch to a relational table: one write per key, the last value.

    The batch is reduced to its last value per key and bulk-written by Spark's
    JDBC writer to a staging table created for this call (a unique name),
    then folded into the target by one MERGE statement (standard SQL; pass
    ``merge_sql`` with ``{staging}`` for dialects that spell upserts
    differently), and the staging table is dropped.  Not exercised against a
    live database here.
    """
    import uuid

    staging = f"{table}_stage_{uuid.uuid4().hex[:12]}"
    latest = latest_per_key(batch, key=key, fields=("seq", value)).select(
        F.col(key).alias("id"), F.col(value).alias(column))
    latest.write.mode("errorifexists").jdbc(url, staging, properties=properties)
    sql = (merge_sql or (
        "MERGE INTO {table} t USING {staging} s ON t.id = s.id "
        "WHEN MATCHED THEN UPDATE SET {column} = s.{column} "
        "WHEN NOT MATCHED THEN INSERT (id, {column}) VALUES (s.id, s.{column})"
    )).format(table=table, staging=staging, column=column)
    jvm = batch.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        try:
            stmt.executeUpdate(sql)
        finally:
            stmt.executeUpdate(f"DROP TABLE {staging}")
            stmt.close()
    finally:
        conn.close()


def hash_upsert_batch(batch: DataFrame, client_factory, hash_name: str = HASH_NAME) -> None:
    """Apply one micro-batch to a key-value store: ``HSET hash_name id value`` per key.

    ``client_factory()`` builds a client on the executor exposing
    ``hset(name, field, value)``; each task opens one client.
    """
    latest = latest_per_key(batch, fields=("seq", "temperature")).select(
        "id", double_text(F.col("temperature")).alias("value"))

    def write(rows):
        client = client_factory()
        for row in rows:
            client.hset(hash_name, row["id"], row["value"])

    latest.foreachPartition(write)
