"""Column expressions shared by the jobs."""

from clickrank.functions.columns import (
    calendar_date,
    day_of_week,
    event_time,
    format_id_list,
    geo_part,
    month_of_year,
    parse_id_list,
    platform_value,
)
