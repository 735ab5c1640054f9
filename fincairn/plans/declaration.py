"""Declared fields of a feature view, kept with the view and enforced on every later load.

A view's fields follow from the build that its models were trained on.  A later build can have other columns,
because category levels come and go.  Loading it under the declaration gives rows with exactly the declared
fields and types, and a report of what was missing, undeclared, or did not fit.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, IntegerType, StructField, StructType

from fincairn.functions.names import quote
from fincairn.plans.store import Entity, FeatureView, Source
from fincairn.sources.files import read_json, write_json

TYPE_NAMES = {"integer": "int", "float": "float"}


def declare_fields(build: DataFrame, keys: Sequence[str], whole: Sequence[str]) -> StructType:
    """32-bit fields for every column but the keys: integers for the ``whole`` ones, floats for the rest."""
    return StructType([StructField(c, IntegerType() if c in whole else FloatType()) for c in build.columns if c not in keys])


def save_view(spark: SparkSession, view: FeatureView, path: str) -> None:
    """Write a view over a stored table, with its declared fields, as one small file."""
    source = view.source
    write_json(spark, {
        "name": view.name, "entity": view.entity.name, "join_keys": view.entity.join_keys, "features": view.features,
        "table": source.table, "path": source.path, "timestamp_field": source.timestamp_field, "created": source.created_timestamp_column,
        "ttl_seconds": view.ttl.total_seconds() if view.ttl else None, "schema": view.schema.jsonValue() if view.schema else None}, path)


def load_view(spark: SparkSession, path: str) -> FeatureView:
    """A view that ``save_view`` wrote."""
    d = read_json(spark, path)
    return FeatureView(
        d["name"], Entity(d["entity"], tuple(d["join_keys"])), Source(d["table"], d["path"], d["timestamp_field"], d["created"]), tuple(d["features"]),
        timedelta(seconds=d["ttl_seconds"]) if d["ttl_seconds"] is not None else None, StructType.fromJson(d["schema"]) if d["schema"] else None)


def declared_rows(build: DataFrame, view: FeatureView) -> DataFrame:
    """Keys and exactly the declared fields with their types; fields that the build lacks, and unfit values, are null."""
    fields = [
        (F.col(quote(f.name)).try_cast(f.dataType) if f.name in build.columns else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in view.schema]
    return build.select(*map(quote, view.entity.join_keys), *fields)


def declaration_report(build: DataFrame, view: FeatureView) -> DataFrame:
    """One row for each field of the declaration or the build, in one pass over the build.

    ``status`` is ok, missing (declared only) or undeclared (in the build only).  ``unfit`` counts values outside
    the range of 32-bit integers, or finite ones that are infinite as 32-bit floats; rounding is no fault.
    """
    declared = {f.name: f.dataType for f in view.schema}
    stored = [c for c in build.columns if c not in view.entity.join_keys]
    counts, rows = [], []
    for n, name in enumerate(stored):
        value = F.col(quote(name))
        cast = value.try_cast(declared.get(name, FloatType()))
        infinite = (F.abs(cast) == float("inf")) & (F.abs(value.cast("double")) < float("inf"))
        unfit = value.isNotNull() & (cast.isNull() | F.coalesce(infinite, F.lit(False)))
        counts += [F.count(value).alias(f"n{n}"), F.count_if(unfit).alias(f"u{n}")]
        rows.append((name, f"n{n}", f"u{n}"))
    entry = lambda name, status, non_null, unfit: F.struct(
        F.lit(name).alias("field"), F.lit(TYPE_NAMES[declared[name].typeName()] if name in declared else None).cast("string").alias("declared_type"),
        F.lit(status).alias("status"), non_null.cast("long").alias("non_null"), unfit.cast("long").alias("unfit"))
    entries = [entry(name, "ok", F.col(n), F.col(u)) if name in declared else entry(name, "undeclared", F.col(n), F.lit(None)) for name, n, u in rows]
    entries += [entry(name, "missing", F.lit(0), F.lit(0)) for name in declared if name not in stored]
    return build.agg(*counts).select(F.inline(F.array(*entries)))
