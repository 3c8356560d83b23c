"""Readers for the keyed live table, the warehouse table, the manifest and fetch answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattflow.session import read_table


def read_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "live_readings")


def read_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "warehouse_readings")


def read_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "zone_manifest")


def read_api_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_responses")


def read_topic_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    from wattflow.sources.topic import read_topic

    return read_topic(spark, f"{tables_dir.rstrip('/')}/power_topic.parquet")
