"""Named jobs that apply the change feed to the user point table.

Refused changes are written to a quarantine folder below the job's output;
the merged point table is published as a new version (see
:mod:`searchkin.sources.versioned`), so readers see the old or the new table,
never a half-written one, and a rerun with the same feed gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchkin.operators import edits
from searchkin.operators.payload_edits import edit_by_function
from searchkin.session import new_work_dir
from searchkin.sources import versioned
from searchkin.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "user_points"), read_table(spark, data_dir, "point_changes")


def merge_points(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Apply the whole feed in order and publish the new point table."""
    out = table_dir or new_work_dir(spark, "merge_points")
    result, rejected, _ = edits.apply_changes(*_inputs(spark, data_dir))
    version = versioned.publish(result, f"{out}/points", quarantine=rejected)
    return versioned.read_version(spark, f"{out}/points", version)


def point_change_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that applying the feed in order refuses, with the reason."""
    _, rejected, _ = edits.apply_changes(*_inputs(spark, data_dir))
    return rejected


def count_points_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points before and after the whole feed, and refused changes."""
    result, rejected, base = edits.apply_changes(*_inputs(spark, data_dir))

    def tagged(df: DataFrame, which: int) -> DataFrame:
        return df.select(*[F.lit(int(i == which)).alias(f"c{i}") for i in range(3)])

    counts = tagged(base, 0).unionByName(tagged(result, 1)).unionByName(tagged(rejected, 2))
    return counts.agg(F.sum("c0").cast("bigint").alias("n_base"),
                      F.sum("c1").cast("bigint").alias("n_points"),
                      F.sum("c2").cast("bigint").alias("n_rejected"))


def insert_points(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Insert the feed's insert batches whole, refusing conflicting batches."""
    out = out_dir or new_work_dir(spark, "insert_points")
    result, refused = edits.insert_batches(*_inputs(spark, data_dir))
    refused.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return result


def insert_points_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add inserts whose key is new; existing points always win."""
    return edits.insert_if_absent(*_inputs(spark, data_dir))


def upsert_points(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add or overwrite points from the feed's upserts; the latest wins."""
    out = out_dir or new_work_dir(spark, "upsert_points")
    result, rejected = edits.upsert(*_inputs(spark, data_dir))
    rejected.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return result


def delete_points(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remove points named by delete changes; absent keys are reported."""
    out = out_dir or new_work_dir(spark, "delete_points")
    result, missing = edits.delete(*_inputs(spark, data_dir), missing_ok=True)
    missing.write.mode("errorifexists").parquet(f"{out}/missing_keys")
    return result


def count_edits(payload: dict | None, change: dict) -> dict | None:
    """Keep a point's user, take over the change's cluster and count the edits; a delete or a change without user removes it."""
    if change["op"] == "delete" or change["user_id"] is None:
        return None
    before = payload or {"user_id": change["user_id"], "n_edits": 0}
    return {"user_id": before["user_id"], "cluster": change["cluster"], "n_edits": before["n_edits"] + 1}


def edit_points_by_function(spark: SparkSession, data_dir: str, table_dir: str | None = None, edit=count_edits) -> DataFrame:
    """Run ``edit`` over every change of the feed and publish the new point table."""
    out = table_dir or new_work_dir(spark, "edit_points")
    points, changes = _inputs(spark, data_dir)
    base = edits.base_points(points).select("vector", "user_id", "cluster", F.lit(0).cast("bigint").alias("n_edits"))
    result, rejected = edit_by_function(base, changes, edit)
    version = versioned.publish(result, f"{out}/points", quarantine=rejected)
    return versioned.read_version(spark, f"{out}/points", version)
