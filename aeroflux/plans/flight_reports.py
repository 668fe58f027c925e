"""Reporting, graph and model jobs over raw flight records.

Each function takes ``(spark, data_dir)`` and returns the job's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeroflux.operators import analytics as an
from aeroflux.operators import graph as gr
from aeroflux.operators import ml
from aeroflux.operators.quality import airport_dim_quality_report as airport_quality
from aeroflux.plans import inputs


def delay_quantiles_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate departure-delay percentiles per origin."""
    return an.delay_quantiles_by_airport(inputs.flights(spark, data_dir))


def approx_distinct_routes_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct routes and flight numbers per carrier."""
    return an.approx_distinct_routes_by_carrier(inputs.flights(spark, data_dir))


def top_routes_by_volume(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The busiest routes by non-cancelled flights."""
    return an.top_routes_by_volume(inputs.flights(spark, data_dir), k)


def delay_rollup_by_carrier_airport_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight counts and arrival delay rolled up over carrier, origin and month."""
    return an.delay_rollup_by_carrier_airport_month(inputs.flights(spark, data_dir))


def daily_airport_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date and origin: flights, cancellations and departure delay."""
    return an.daily_airport_delay_summary(inputs.flights(spark, data_dir))


def carrier_on_time_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly on-time arrival rate per carrier."""
    return an.carrier_on_time_rate_by_month(inputs.flights(spark, data_dir))


def route_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route: flights, delays and distance."""
    return an.route_delay_summary(inputs.flights(spark, data_dir))


def cancellation_rate_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellations per carrier and cancellation code."""
    return an.cancellation_rate_by_carrier(inputs.flights(spark, data_dir))


def diversion_counts_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diverted flights per scheduled destination."""
    return an.diversion_counts_by_airport(inputs.flights(spark, data_dir))


def taxi_time_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean taxi-out and taxi-in time per airport."""
    return an.taxi_time_by_airport(inputs.flights(spark, data_dir))


def hourly_departure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures and mean delay per origin and scheduled local hour."""
    return an.hourly_departure_profile(inputs.flights(spark, data_dir))


def duplicate_flight_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw flight rows that occur more than once."""
    return an.duplicate_flight_rows_report(inputs.flights(spark, data_dir))


def route_network_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of airports over the weighted route graph."""
    return gr.pagerank(gr.route_edges(inputs.flights(spark, data_dir)))


def airport_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the undirected route network."""
    return gr.connected_components(gr.route_edges(inputs.flights(spark, data_dir)))


def min_hops_from_hub(spark: SparkSession, data_dir: str, start: str | None = None) -> DataFrame:
    """Fewest legs from the busiest origin (or ``start``) to every reachable airport."""
    return gr.min_hops(gr.route_edges(inputs.flights(spark, data_dir)), start)


def arrival_delay_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-arrival probability of held-out flights from a model trained on earlier ones."""
    return ml.arrival_delay_classifier(inputs.flights(spark, data_dir))


def arrival_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted arrival delay of held-out flights."""
    return ml.arrival_delay_regression(inputs.flights(spark, data_dir))


def airport_dim_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality counts of the airport master list."""
    return airport_quality(inputs.airports(spark, data_dir), inputs.polygons(spark, data_dir))
