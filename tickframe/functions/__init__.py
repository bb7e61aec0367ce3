"""Column -> Column helpers: time text, number text, wire casts and labels.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from tickframe.functions.times import (
    from_epoch_ms, http_date, instant, local_time_text, local_wall_clock,
    to_epoch_ms, utc_date, utc_month_start,
)
from tickframe.functions.numbers import (
    fixed_decimals, grouped_decimals, readable_size, round_half_up,
    shortest_decimal_text, price_size_label, exact_average,
)
from tickframe.functions.labels import server_label, direction_label, aggressor_side
