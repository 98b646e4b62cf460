"""Batch jobs over the click topic: decoding, parsing, quarantine, dedup and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import cleaning, clicks, contracts, conversion
from shoplake.plans import orders_fact
from shoplake.session import run_folder
from shoplake.sources import tables


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clicks.countable_events(clicks.parse_messages(tables.read_clicks(spark, tables_dir)))


def decode_click_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's payload as UTF-8 text."""
    return clicks.decode_messages(tables.read_clicks(spark, tables_dir))


def parse_click_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message parsed into the five event fields."""
    return clicks.parse_messages(tables.read_clicks(spark, tables_dir))


def click_parse_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot be counted, with payload and reason, written as a table beside the counts."""
    folder = run_folder(spark, "click_parse_quarantine")
    messages = tables.read_clicks(spark, tables_dir)
    clicks.page_views(clicks.countable_events(clicks.parse_messages(messages))) \
        .write.mode("overwrite").parquet(f"{folder}/page_views")
    clicks.quarantine(messages).write.mode("overwrite").parquet(f"{folder}/click_quarantine")
    return spark.read.parquet(f"{folder}/click_quarantine")


def encode_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed events serialised back to JSON."""
    parsed = clicks.parse_messages(tables.read_clicks(spark, tables_dir))
    return clicks.encode_events(parsed.where("valid_json"))


def page_views_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per URL per event-time minute over the whole topic."""
    return clicks.page_views(_events(spark, tables_dir))


def page_views_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per URL per event-time hour."""
    return clicks.page_views(_events(spark, tables_dir), "1 hour")


def action_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per action per event-time minute."""
    return clicks.action_counts(_events(spark, tables_dir))


def click_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events with redelivered copies removed."""
    return clicks.dedup_events(_events(spark, tables_dir))


def page_views_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views per URL per minute over deduplicated events."""
    return clicks.page_views(clicks.dedup_events(_events(spark, tables_dir)))


def user_click_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per user per UTC event day."""
    return clicks.user_click_counts(_events(spark, tables_dir))


def click_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's visits: when they began and ended, and what was put in the cart or checked out."""
    return clicks.sessions(clicks.dedup_events(_events(spark, tables_dir)))


def click_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and JSON types in the payloads of both click topics, per arrival day."""
    return clicks.field_profile(tables.read_clicks(spark, tables_dir).unionByName(tables.read_app_clicks(spark, tables_dir)))


def daily_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors of site and app, buyers and revenue per day and country."""
    messages = tables.read_clicks(spark, tables_dir).unionByName(tables.read_app_clicks(spark, tables_dir))
    users, products, orders = (read(spark, tables_dir) for read in (tables.read_users, tables.read_products, tables.read_orders))
    return conversion.daily_conversion(clicks.parse_messages(messages), cleaning.clean_users(users),
                                       orders_fact.fact_rows(users, products, orders))


def page_views_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per minute per user country, users taken from the click's event day."""
    users = cleaning.clean_users(tables.read_users(spark, tables_dir))
    return clicks.page_views_by_country(_events(spark, tables_dir), users)


def conform_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page-view rows that cannot be loaded into fact_page_views, with the reason."""
    views = clicks.page_views(_events(spark, tables_dir))
    return contracts.rejected_rows(views, contracts.FACT_PAGE_VIEWS).select(
        "window_start", "url", "view_count", "reason")
