"""Default dates for the last closed reporting period. Jobs also accept their dates as keyword arguments."""

from datetime import date

# The first day after the last closed month; ``tillhouse.closing`` measures tenure and recency as of this date.
REPORT_DATE = date(2025, 7, 1)
LAST_CLOSED_MONTH = date(2025, 6, 1)

# The first monthly snapshot date in the customer features backfill.
BACKFILL_START = date(2024, 2, 1)

# Train/test cutoffs: ML models train on sales before these dates and are evaluated on actuals from then on.
CUSTOMER_CUTOFF = date(2025, 4, 1)
STORE_CUTOFF = date(2025, 6, 3)
