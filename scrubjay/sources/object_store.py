"""Reading and writing against object-store URIs (``gs://``) or local paths alike.

Spark resolves a path's file system from its scheme, so the same reader and writer serve
both. For Cloud Storage the Hadoop connector must be on the classpath; these settings make
it authenticate with a service-account key file. They are passed as per-read and per-write
options (Spark hands data-source options to the Hadoop file system), so one session can
talk to several buckets with different keys without changing global state.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from scrubjay.sources.parquet import scan_parquet, sink_parquet

OBJECT_STORE_SCHEMES = ("gs://",)


def is_object_store(uri: str) -> bool:
    return uri.startswith(OBJECT_STORE_SCHEMES)


def object_store_settings(key_file: str, grpc: bool = False) -> dict[str, str]:
    """Hadoop settings for Cloud Storage with a service-account JSON key file; ``grpc``
    switches the connector to its gRPC transport."""
    settings = {
        "fs.gs.impl": "com.google.cloud.hadoop.fs.gcs.GoogleHadoopFileSystem",
        "fs.AbstractFileSystem.gs.impl": "com.google.cloud.hadoop.fs.gcs.GoogleHadoopFS",
        "fs.gs.auth.type": "SERVICE_ACCOUNT_JSON_KEYFILE",
        "fs.gs.auth.service.account.json.keyfile": key_file,
        "google.cloud.auth.service.account.enable": "true",
        "google.cloud.auth.service.account.json.keyfile": key_file,
    }
    if grpc:
        settings["fs.gs.grpc.enable"] = "true"
    return settings


def session_settings(key_file: str, grpc: bool = False) -> dict[str, str]:
    """The same settings in ``spark.hadoop.*`` form, for building a session up front."""
    return {f"spark.hadoop.{key}": value for key, value in object_store_settings(key_file, grpc).items()}


def _options_for(uri: str, key_file: str | None, grpc: bool = False) -> dict[str, str]:
    if key_file and is_object_store(uri):
        return object_store_settings(key_file, grpc)
    return {}


def copy_table(spark: SparkSession, source: str, target: str, key_file: str | None = None,
               grpc: bool = False) -> DataFrame:
    """Read Parquet at ``source`` and write it as Parquet to ``target``; return the copy.

    Either location may be a local path or an object-store URI; object-store access
    authenticates with ``key_file``. Earlier output at ``target`` is replaced, and nothing is
    written anywhere else.
    """
    df = scan_parquet(spark, source, _options_for(source, key_file, grpc))
    sink_parquet(df, target, _options_for(target, key_file, grpc))
    return scan_parquet(spark, target, _options_for(target, key_file, grpc))


def main(argv: list[str] | None = None) -> None:
    """``copy SOURCE TARGET [--key-file KEY]``: copy a Parquet table between locations."""
    from scrubjay.session import build_session

    parser = argparse.ArgumentParser(description="Copy a Parquet table between local paths and object stores.")
    parser.add_argument("source")
    parser.add_argument("target")
    parser.add_argument("--key-file", help="service-account key for object-store URIs")
    parser.add_argument("--grpc", action="store_true", help="use the connector's gRPC transport")
    args = parser.parse_args(argv)
    spark = build_session("copy", session_settings(args.key_file, args.grpc) if args.key_file else None)
    print(copy_table(spark, args.source, args.target, args.key_file, args.grpc).count(), "rows copied")


if __name__ == "__main__":
    main()
