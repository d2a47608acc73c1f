"""Trial runs that preview the output of the batch jobs.

Each runs the real job on input from a data directory, against its own copy of the stored tables in a new work
directory under `spark.checkpoint.dir`. The data directory is never modified.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast import schemas
from tillcast.operators.evaluation import pinned
from tillcast.plans.quarantine import Quarantine
from tillcast.plans.rehearsal import TrialRunPaths
from tillcast.sources.database import session_database
from tillcast.sources.tables import read_table, read_tables

# Trial runs are interactive, so they use a shorter retry delay than scheduled jobs.
RETRY_DELAY_SECONDS = 1
_STORED_TABLES = ("weather_hourly", "revenue_daily", "calendar_days")
