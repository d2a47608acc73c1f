"""Run batch jobs, streams and queries from a shell or scheduler. Options map to each job function's parameters."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillcast.models import queries as model_queries
from tillcast.models.revenue_model import forecast_revenue
from tillcast.plans import calendar, daily_run, fetching, publishing, revenue, weather
from tillcast.plans import queries as plan_queries
from tillcast.reports import queries as report_queries
from tillcast.session import build_session
from tillcast.sources.database import Database
from tillcast.streaming import days, forecasts, orders
from tillcast.streaming import queries as stream_queries
from tillcast.streaming.landing import Pace
from tillcast.transforms import queries as transform_queries
from tillcast.transforms.folder import load_model_inputs

QUERIES = {
    name: function
    for module in (
        transform_queries,
        plan_queries,
        report_queries,
        stream_queries,
        model_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a named report, model or job dry run on a data directory; show the result or save it as new Parquet data."""
    if name not in QUERIES:
        raise SystemExit(
            f"There is no query {name}. Choose from: {', '.join(sorted(QUERIES))}"
        )
    _write_or_show(QUERIES[name](spark, data), output)


def sql(
    spark: SparkSession, statement: str, data: str, output: str | None = None
) -> None:
    """Run a SQL query on the stored tables and views; show the result or save it as new Parquet data."""
    _write_or_show(transform_queries.dashboard_sql(spark, data, statement), output)


def publish(spark: SparkSession, tables: str, url: str, connections: int = 8) -> None:
    """Sync the stored tables and both views to the database at a JDBC URL, writing only changes."""
    database = Database(url, connections=connections)
    publishing.publish_tables(spark, tables, database).show()
    publishing.publish_views(spark, tables, database)


def predict_revenue(spark: SparkSession, data: str, model: str, table: str) -> None:
    """Train the revenue model on a data directory, then save the model and its predictions for the next two weeks."""
    forecast_revenue(*load_model_inputs(spark, data), model, table)


COMMANDS = (
    daily_run.run_daily,
    fetching.fetch_forecasts,
    fetching.backfill_weather,
    weather.validate_forecasts,
    weather.refresh_weather,
    weather.update_archive,
    weather.load_archive,
    weather.import_named_archive,
    weather.repair_weather,
    weather.sync_daily_weather,
    revenue.stage_exports,
    revenue.refresh_revenue,
    revenue.load_staged_revenue,
    revenue.refresh_orders,
    revenue.refresh_revenue_history,
    revenue.audit_exports,
    calendar.generate_calendar,
    calendar.load_staged_calendar,
    calendar.refresh_calendar,
    forecasts.follow_forecasts,
    forecasts.follow_rain_alerts,
    forecasts.follow_forecast_changes,
    days.follow_daily_weather,
    days.follow_revenue_analysis,
    orders.follow_till_files,
    orders.follow_exports,
    orders.follow_hourly_orders,
    orders.follow_trading_sessions,
    predict_revenue,
    publish,
    query,
    sql,
)

_ARGUMENT_PARSERS = {str: str, int: int, float: float, date: date.fromisoformat}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in COMMANDS:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add an option for each job parameter that can be parsed from a string; the others keep their defaults."""
    for name, parameter in inspect.signature(job).parameters.items():
        annotation = parameter.annotation
        required = parameter.default is parameter.empty
        converter = _ARGUMENT_PARSERS.get(
            (typing.get_args(annotation) or [annotation])[0]
        )
        if annotation is Pace:
            help_text = (
                "keep running and look for input at this interval, such as '5 minutes'"
            )
            parser.add_argument(
                "--every",
                dest=name,
                type=lambda arg: Pace(every=arg),
                default=Pace(),
                help=help_text,
            )
        elif annotation == Database | None:
            parser.add_argument(
                "--database", dest=name, type=Database, metavar="JDBC_URL"
            )
        elif converter:
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=converter,
                nargs="+" if typing.get_origin(annotation) is Sequence else None,
                required=required,
                default=None if required else parameter.default,
            )


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)
    result = options.pop("job")(build_session(), **options)
    if isinstance(result, DataFrame):
        result.show(5)
