"""Read the JSON manifests of previous runs and determine which outputs still need to be built."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.literals import literal
from tallymill.ingest.raw_layer import MANIFESTS_TABLE
from tallymill.operators.frames import (
    aggregate,
    materialize,
    create_local_df,
    union_all,
)
from tallymill.operators.joins import attach
from tallymill.sources.files import FileSystemClient
from tallymill.sources.store import Store

MANIFEST_SCHEMA = """
    stage string, raw_path string, source_sha256 string, row_count bigint, raw_sha256 string,
    row_count_read bigint, row_count_valid bigint, row_count_rejected bigint"""

_MANIFEST_FILE_SCHEMA = "manifest_path string, body string"

# Spark's JSON functions ignore anything after the first value. To detect trailing content, wrap the body
# in an array followed by a sentinel: it is one complete object only if the second element is that sentinel.
_IS_SINGLE_JSON_OBJECT = """coalesce(
    startswith(btrim(body, ' \\t\\r\\n'), '{')
    AND try_variant_get(try_parse_json(concat('[', body, ',"', md5(body), '"]')), '$[1]', 'string') = md5(body),
    false)"""


def read_manifest_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read ``manifest_path`` and ``body`` for the manifests under ``base_dir``; empty if it does not exist.

    For a warehouse or one of its layers, return the current manifest of every file. In any other
    directory, treat each JSON file as a manifest.
    """
    fs = FileSystemClient(spark, base_dir)
    if not fs.exists(base_dir):
        return create_local_df(spark, [], _MANIFEST_FILE_SCHEMA)
    store_roots = [
        path.rpartition("/")[0]
        for prefix in ("", "*/")
        for path in fs.matches(f"{base_dir}/{prefix}_manifests")
    ]
    if store_roots:
        return union_all(
            _read_stored_manifests(Store(spark, root, rebuildable=True))
            for root in store_roots
        )
    files_df = spark.read.text(
        base_dir, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    return files_df.selectExpr("_metadata.file_path AS manifest_path", "value AS body")


def parse_manifests(files_df: DataFrame) -> DataFrame:
    """Parse raw and trusted manifests into one schema. Corrupt ones yield null fields, even if partly parseable."""

    def select_by_stage(raw_expr: str, trusted_expr: str) -> str:
        return f"CASE found.stage WHEN 'raw' THEN {raw_expr} WHEN 'trusted' THEN {trusted_expr} END"

    parsed_df = files_df.selectExpr(
        "*", f"{_IS_SINGLE_JSON_OBJECT} AS is_readable"
    ).selectExpr(
        "*",
        f"from_json(if(is_readable, body, NULL), {literal(MANIFEST_SCHEMA)}) AS found",
    )
    return parsed_df.selectExpr(
        "manifest_path",
        "is_readable",
        "found.stage",
        "found.raw_path",
        f"{select_by_stage('found.source_sha256', 'found.raw_sha256')} AS sha256",
        f"{select_by_stage('found.row_count', 'found.row_count_read')} AS rows_read",
        f"{select_by_stage('NULL', 'found.row_count_valid')} AS rows_valid",
        f"{select_by_stage('NULL', 'found.row_count_rejected')} AS rows_rejected",
    )


def rebuild_plan(manifests_df: DataFrame) -> DataFrame:
    """Assign a 'build', 'rebuild' or 'skip' action to each raw manifest from ``parse_manifests``.

    Trusted manifests are pre-aggregated to one row per path and hash, so a path that was built
    thousands of times does not cause join fan-out.
    """
    manifests_df = materialize(manifests_df)
    raw_df = manifests_df.filter("stage = 'raw'").select(
        "manifest_path", "raw_path", "sha256", "rows_read"
    )
    trusted_df = manifests_df.filter("stage = 'trusted'")
    build_counts_df = aggregate(trusted_df, ["raw_path"], "count(*) AS builds")
    builds_by_hash_df = aggregate(
        trusted_df,
        ["raw_path", "sha256"],
        "if(min(rows_read) = max(rows_read), min(rows_read), NULL) AS rows_built",
        "bool_and(coalesce(rows_read = try_add(rows_valid, rows_rejected), false)) AS adds_up",
    )
    joined_df = attach(raw_df, build_counts_df, ["raw_path"], "manifest_path", "left")
    return attach(
        joined_df, builds_by_hash_df, ["raw_path", "sha256"], "manifest_path", "left"
    ).selectExpr(
        "manifest_path",
        "raw_path",
        "coalesce(builds, 0) AS trusted_manifests",
        "CASE WHEN builds IS NULL THEN 'build' WHEN adds_up IS NULL THEN 'rebuild' ELSE 'skip' END AS action",
        "if(adds_up IS NULL, NULL, adds_up AND coalesce(rows_built = rows_read, false)) AS counts_agree",
    )


def _read_stored_manifests(store: Store) -> DataFrame:
    snapshot = store.current()
    path = store.manifest_path(snapshot.version)
    if MANIFESTS_TABLE in snapshot.tables:
        path_expr = f"concat({literal(path)}, '#', source_path) AS manifest_path"
        return snapshot.read(MANIFESTS_TABLE).selectExpr(
            path_expr, "to_json(struct(*)) AS body"
        )
    return create_local_df(
        store.spark,
        [(path, json.dumps(snapshot.facts))] if "stage" in snapshot.facts else [],
        _MANIFEST_FILE_SCHEMA,
    )
