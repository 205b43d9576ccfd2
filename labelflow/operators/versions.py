"""Query and update the model versions table. Versions are compared numerically."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_remove,
    asc_nulls_last,
    col,
    count,
    current_timestamp,
    explode,
    lit,
    max_by,
    when,
)

from labelflow.cluster.ordering import with_running_totals
from labelflow.cluster.sizing import stage
from labelflow.settings import NO_STAGE, PRODUCTION_STAGE, SERVED_STAGE


def with_new_versions(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Add a version for each unregistered run, incrementing from its model's latest version.

    ``runs`` has ``run_id``, ``model_name``, ``end_time`` and optionally ``model_id``. Earlier runs
    get lower versions. Version numbers are a running total that starts at the latest version and
    adds one per run, so numbering stays parallel even when runs are skewed towards one model.
    """
    model_id = (
        col("model_id") if "model_id" in runs.columns else lit(None).cast("string")
    )
    unregistered_runs = runs.join(versions, "run_id", "left_anti").select(
        col("model_name").alias("name"),
        "run_id",
        model_id.alias("model_id"),
        "end_time",
        lit(1).alias("step"),
    )
    max_versions = versions.groupBy("name").agg(F.max("version").alias("step"))
    increments = stage(
        unregistered_runs.unionByName(max_versions, allowMissingColumns=True),
        "new-versions",
    )
    is_new = col("run_id").isNotNull()
    sort_keys = [is_new, asc_nulls_last("end_time"), "run_id"]
    numbered = with_running_totals(
        increments, sort_keys, {"version": col("step")}, by=["name"]
    )
    new_versions = numbered.filter(is_new).withColumns(
        {
            "current_stage": lit(NO_STAGE),
            "aliases": array().cast("array<string>"),
            "created_at": current_timestamp(),
        }
    )
    return versions.unionByName(new_versions.select(*versions.columns))


def _update_aliases(alias: str, is_target: Column) -> Column:
    other_aliases = array_remove("aliases", alias)
    return when(is_target, array_append(other_aliases, alias)).otherwise(other_aliases)


def with_alias(versions: DataFrame, name: str, version: int, alias: str) -> DataFrame:
    """Assign an alias to one version and remove it from the model's other versions."""
    new_aliases = when(
        col("name") == name, _update_aliases(alias, col("version") == version)
    )
    return versions.withColumn("aliases", new_aliases.otherwise(col("aliases")))


def with_alias_on_newest(versions: DataFrame, alias: str) -> DataFrame:
    """Assign an alias to each model's latest version and remove it from all other versions."""
    latest = versions.groupBy("name").agg(F.max("version").alias("version"))
    flagged = versions.join(
        latest.withColumn("newest", lit(True)), ["name", "version"], "left"
    )
    return flagged.withColumn("aliases", _update_aliases(alias, col("newest"))).drop(
        "newest"
    )


def with_stage(
    versions: DataFrame, name: str, version: int, new_stage: str
) -> DataFrame:
    """Transition one model version to the given stage."""
    is_target = (col("name") == name) & (col("version") == version)
    updated_stage = when(is_target, new_stage).otherwise(col("current_stage"))
    return versions.withColumn("current_stage", updated_stage)


def diff_aliases(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each alias's current and previous version, using the highest if several have it."""

    def explode_aliases(versions: DataFrame, version_col: str) -> DataFrame:
        aliases = explode(array_compact("aliases")).alias("alias")
        return versions.select("name", aliases, col("version").alias(version_col))

    return (
        explode_aliases(after, "version")
        .unionByName(
            explode_aliases(before, "previous_version"), allowMissingColumns=True
        )
        .groupBy("name", "alias")
        .agg(
            F.max("version").alias("version"),
            F.max("previous_version").alias("previous_version"),
        )
        .filter(col("version").isNotNull())
    )


def resolve_versions(versions: DataFrame, alias: str) -> DataFrame:
    """Return each model's latest version overall, in staging, in production and with ``alias``."""

    def max_version_where(condition: Column) -> Column:
        return F.max(when(condition, col("version")))

    resolved = versions.groupBy("name").agg(
        count("*").alias("version_count"),
        F.max("version").alias("newest_version"),
        max_by("run_id", "version").alias("newest_run_id"),
        max_version_where(col("current_stage") == SERVED_STAGE).alias(
            "staging_version"
        ),
        max_version_where(col("current_stage") == PRODUCTION_STAGE).alias(
            "production_version"
        ),
        max_version_where(array_contains("aliases", alias)).alias(f"{alias}_version"),
    )
    is_newest = col("staging_version").eqNullSafe(col("newest_version"))
    return resolved.withColumn("staging_is_newest", is_newest)
