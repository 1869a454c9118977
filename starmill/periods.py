"""Default date parameters for the named queries."""

from datetime import date

AS_OF = date(2025, 1, 1)
FIRST_REPORT_DAY = date(2021, 1, 1)
LAST_REPORT_DAY = date(2024, 12, 31)
LAST_DELIVERY_NIGHT = date(2025, 3, 2)

# Models are trained on order lines before the cutoff and evaluated on the following months.
TRAINING_CUTOFF = date(2024, 7, 1)
HORIZON_MONTHS = 6

# The nightly batch to roll back, and the retention cutoff: customers last active before it are erased.
WITHDRAWN_NIGHT = date(2025, 2, 19)
ERASURE_CUTOFF = date(2022, 1, 1)
