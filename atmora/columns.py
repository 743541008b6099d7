"""Column names shared by every layer.

The two feeds and their indicators are described by the ``feeds`` table; the
names below are the ones the silver table and the reports are built on.
"""

WEATHER_FEED = "weather_data"
AIR_QUALITY_FEED = "air_quality_data"

# Weather indicators and their declared types, in feed order.
WEATHER_MEASURES = (
    ("temperature_2m", "double"),
    ("relative_humidity_2m", "bigint"),
    ("precipitation", "double"),
    ("wind_speed_10m", "double"),
    ("wind_direction_10m", "bigint"),
)

# Air-quality indicators, all doubles, in feed order.
AIR_MEASURES = (
    ("pm10", "double"),
    ("pm2_5", "double"),
    ("carbon_monoxide", "double"),
    ("nitrogen_dioxide", "double"),
    ("ozone", "double"),
)

# Silver columns after run_date, in table order: weather side, city, air side.
SILVER_COLUMNS = (
    ["time"]
    + [name for name, _ in WEATHER_MEASURES]
    + ["city_name"]
    + [name for name, _ in AIR_MEASURES]
)

# The nine measures the profile describes: every indicator but wind direction.
PROFILE_MEASURES = (
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "wind_speed_10m",
    "pm10",
    "pm2_5",
    "carbon_monoxide",
    "nitrogen_dioxide",
    "ozone",
)

# The six weather/pollution correlations of the pooled report: (name, x, y).
WIND_CORRELATIONS = (
    ("wind_pm25_correlation", "wind_speed_10m", "pm2_5"),
    ("wind_pm10_correlation", "wind_speed_10m", "pm10"),
)
TEMP_HUMIDITY_CORRELATIONS = (
    ("temp_pm25_corr", "temperature_2m", "pm2_5"),
    ("temp_ozone_corr", "temperature_2m", "ozone"),
    ("humidity_pm25_corr", "relative_humidity_2m", "pm2_5"),
    ("humidity_ozone_corr", "relative_humidity_2m", "ozone"),
)

# Predictors of the PM2.5 regression, in coefficient order after the intercept.
REGRESSION_TERMS = ("temperature_2m", "relative_humidity_2m", "precipitation", "wind_speed_10m")

# The silver table, in column order.
SILVER_SCHEMA = (
    "run_date date, time timestamp_ntz, temperature_2m double, relative_humidity_2m bigint, "
    "precipitation double, wind_speed_10m double, wind_direction_10m bigint, city_name string, "
    "pm10 double, pm2_5 double, carbon_monoxide double, nitrogen_dioxide double, ozone double"
)
