"""Column lists, day and month names and output schemas used across the package."""

from __future__ import annotations

# English day names exactly as the calendar dimension stores them.  The monthly
# split counts a row only when ``the_day`` equals one of these, case and spaces
# included.
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday")
WEEKEND_NAMES = ("Saturday", "Sunday")
DAY_NAMES = WEEKDAY_NAMES + WEEKEND_NAMES

# English month names, January first.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

# Promotion id meaning "sold without a promotion".
NO_PROMOTION = 0

SALES_COLUMNS = (
    "product_id", "time_id", "customer_id", "promotion_id", "store_id",
    "store_sales", "store_cost", "unit_sales", "last_update",
)
FACT_COLUMNS = SALES_COLUMNS[:-1]

PROMOTION_COLUMNS = (
    "promotion_id", "promotion_district_id", "promotion_name", "media_type",
    "cost", "start_date", "end_date", "last_update",
)

# Grouping key of the monthly split.
SPLIT_KEY = ("region_id", "promotion_id", "the_year", "the_month")

# The published monthly split, in the column order of its CSV hand-off.
SALES_AGG_DDL = (
    "region_id INT, promotion_id INT, the_year INT, the_month STRING, "
    "cost DOUBLE, weekday_sales DOUBLE, weekend_sales DOUBLE"
)
SALES_AGG_COLUMNS = (
    "region_id", "promotion_id", "the_year", "the_month",
    "cost", "weekday_sales", "weekend_sales",
)

# Money is exact decimal everywhere until a report converts it for output.
MONEY_TYPE = "decimal(12,4)"
