"""Jobs pricing the quoted markets table.

Each method prices every market in one distributed job; markets that fail
validation keep their rows with NULL prices and a status saying why.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from downfield.operators import markets as mk
from downfield.sources import tables

MARGIN = mk.DEFAULT_MARGIN
GROSS_MARGIN = 0.0


def market_normalize(spark: SparkSession, data_dir: str, margin: float = MARGIN) -> DataFrame:
    """Validation status and normalised probabilities per market outcome."""
    out = mk.normalize(tables.markets(spark, data_dir), margin)
    return out.select("market_id", "outcome", "n_outcomes", "raw_sum", "prob_norm", "status")


def price_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decimal, American and fractional odds from raw probabilities."""
    return mk.naive_prices(tables.markets(spark, data_dir))


def price_basic(spark: SparkSession, data_dir: str, margin: float = MARGIN) -> DataFrame:
    """Basic margin method."""
    return mk.price_closed_form(tables.markets(spark, data_dir), "basic", margin).select(
        "market_id", "outcome", "odds", "status")


def price_wpo(spark: SparkSession, data_dir: str, margin: float = MARGIN) -> DataFrame:
    """Margin weights proportional to the odds; returns the specific margin."""
    return mk.price_closed_form(tables.markets(spark, data_dir), "wpo", margin).select(
        "market_id", "outcome", "odds", "status", "specific_margin")


def price_additive(spark: SparkSession, data_dir: str, margin: float = MARGIN) -> DataFrame:
    """Margin spread equally over the outcomes."""
    return mk.price_closed_form(tables.markets(spark, data_dir), "additive", margin).select(
        "market_id", "outcome", "odds", "status")


def price_balanced_book(spark: SparkSession, data_dir: str, margin: float = MARGIN,
                        gross_margin: float = GROSS_MARGIN) -> DataFrame:
    """Balanced-book method; returns its parameter z."""
    return mk.price_closed_form(tables.markets(spark, data_dir), "balanced_book", margin,
                                gross_margin).select("market_id", "outcome", "odds", "status", "z")


def price_odds_ratio(spark: SparkSession, data_dir: str, margin: float = MARGIN) -> DataFrame:
    """Odds-ratio method; returns the solved odds ratio c."""
    return mk.price_solved(tables.markets(spark, data_dir), "odds_ratio", margin).select(
        "market_id", "outcome", "odds", "status", "c")


def price_power(spark: SparkSession, data_dir: str, margin: float = MARGIN) -> DataFrame:
    """Power method; returns the solved exponent k."""
    return mk.price_solved(tables.markets(spark, data_dir), "power", margin).select(
        "market_id", "outcome", "odds", "status", "k")


def price_shin(spark: SparkSession, data_dir: str, margin: float = MARGIN,
               gross_margin: float = GROSS_MARGIN) -> DataFrame:
    """Shin's method; returns the solved insider share z."""
    return mk.price_solved(tables.markets(spark, data_dir), "shin", margin, gross_margin).select(
        "market_id", "outcome", "odds", "status", "z")


def quote_board(spark: SparkSession, data_dir: str, margin: float = MARGIN) -> DataFrame:
    """Basic-method prices published with decimal, American and fractional odds."""
    priced = mk.price_closed_form(tables.markets(spark, data_dir), "basic", margin)
    return mk.quote_board(priced)


def price_without_normalizing(spark: SparkSession, data_dir: str, margin: float = MARGIN,
                              gross_margin: float = GROSS_MARGIN) -> DataFrame:
    """All seven margin methods on the probabilities as quoted, for comparing them with normalised prices."""
    return mk.price_all_methods(tables.markets(spark, data_dir), margin, gross_margin, normalized=False)
