"""Build the SCD Type 2 history of each enrollment's status and amount paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from courselake.operators.frames import select_with_join_key, union_all
from courselake.operators.ordered import OrderedWindow, id_range_chunk
from courselake.operators.sizes import broadcast_if_small
from courselake.plans.changes import is_delete
from courselake.sources.tables import TableSource, open_tables
from courselake.sources.warehouse import open_warehouse


def enrollment_history(
    spark: SparkSession, source: TableSource, *, target: str | None = None
) -> DataFrame:
    """Save and return one row per enrollment version, with its validity period.

    The stored row is the first version and has a null ``valid_from``. No-op changes do not create a new version.
    """
    tables = open_tables(spark, source)
    change_feed = tables.matriculas_mudancas
    tracked_cols = ["status", "valor_pago"]
    snapshot = select_with_join_key(
        tables.matriculas,
        "matricula_id",
        struct(lit(False).alias("deleted"), *tracked_cols).alias("state"),
    )
    state = struct(
        is_delete().alias("deleted"),
        *(when(~is_delete(), col(name)).alias(name) for name in tracked_cols),
    )
    changes = change_feed.select(
        "matricula_id",
        "mudanca_id",
        state.alias("state"),
        col("ocorrido_em").alias("valid_from"),
    )

    # Most enrollments have no changes, so they skip the sort and go straight to the output.
    changed_ids = broadcast_if_small(change_feed.select("matricula_id").distinct())
    unchanged = snapshot.join(changed_ids, "matricula_id", "left_anti").withColumn(
        "version", lit(1)
    )

    window = OrderedWindow.suited_to(
        change_feed, "matricula_id", ["mudanca_id"], id_range_chunk("mudanca_id")
    )
    versions = window.distinct(
        union_all([snapshot.join(changed_ids, "matricula_id", "left_semi"), changes])
    )
    versions = window.previous(versions, "state_before", "state").where(
        "NOT state <=> state_before"
    )
    versions = window.following(
        window.running(versions, version=(F.sum, lit(1))), "valid_to", "valid_from"
    )

    history = union_all([unchanged, versions]).select(
        "matricula_id", col("version").cast("int"), "state.*", "valid_from", "valid_to"
    )
    warehouse = open_warehouse(spark, target, "enrollment_history")
    warehouse.commit(replace={"enrollment_history": history})
    return warehouse.read("enrollment_history")
