"""Category labels used to group days in dashboards."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, weekday, when

from tillcast.functions.columns import ColumnOrName, column

# Monday is 0. The shops' weekend starts on Friday.
WEEKEND_DAYS = (4, 5, 6)

DAY_TYPES = WEEKDAY, WEEKEND = ("Weekday", "Weekend")

# Labels for dry, light, moderate and heavy rain, with inclusive upper bounds in millimetres for light and moderate.
RAIN_CATEGORIES = DRY, LIGHT, MODERATE, HEAVY = (
    "Tidak Hujan",
    "Hujan Ringan",
    "Hujan Sedang",
    "Hujan Lebat",
)
LIGHT_UP_TO_MM, MODERATE_UP_TO_MM = 2, 5

# Labels for cold, warm, normal and hot, with their thresholds in degrees Celsius.
TEMP_CATEGORIES = COLD, WARM, NORMAL, HOT = ("Dingin", "Hangat", "Normal", "Panas")
COLD_BELOW_C = 26
WARM_UP_TO_C = 27
NORMAL_UP_TO_C = 28

# Categorical columns of the analysis view and their allowed values.
FACTORS = {
    "day_type": DAY_TYPES,
    "rain_category": RAIN_CATEGORIES,
    "temp_category": TEMP_CATEGORIES,
}

# Placeholder for a null label in a report's grouping key.
MISSING_LABEL = "(none)"


def falls_on_weekend(
    day: ColumnOrName, weekend_days: Sequence[int] = WEEKEND_DAYS
) -> Column:
    return weekday(day).isin(*weekend_days)


def day_type(is_weekend: ColumnOrName, keep_nulls: bool = False) -> Column:
    """Map the flag to `Weekend` or `Weekday`. Null is treated as a weekday unless `keep_nulls` is set."""
    label = when(column(is_weekend), WEEKEND)
    return (
        label.when(~column(is_weekend), WEEKDAY)
        if keep_nulls
        else label.otherwise(WEEKDAY)
    )


def rain_category(total_rain: ColumnOrName, keep_nulls: bool = False) -> Column:
    """Categorise daily rainfall. Null is treated as heavy unless `keep_nulls` is set."""
    rain = column(total_rain)
    label = (
        when(rain == 0, DRY)
        .when(rain <= LIGHT_UP_TO_MM, LIGHT)
        .when(rain <= MODERATE_UP_TO_MM, MODERATE)
    )
    return label.when(rain.isNotNull(), HEAVY) if keep_nulls else label.otherwise(HEAVY)


def temp_category(avg_temp: ColumnOrName, keep_nulls: bool = False) -> Column:
    """Categorise daily average temperature. Null is treated as hot unless `keep_nulls` is set."""
    temp = column(avg_temp)
    label = (
        when(temp < COLD_BELOW_C, COLD)
        .when(temp <= WARM_UP_TO_C, WARM)
        .when(temp <= NORMAL_UP_TO_C, NORMAL)
    )
    return label.when(temp.isNotNull(), HOT) if keep_nulls else label.otherwise(HOT)


def fill_missing_label(label: ColumnOrName) -> Column:
    return coalesce(label, lit(MISSING_LABEL))
