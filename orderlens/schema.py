"""Column contract of an order feed and the default status sets."""

# The ten columns every order feed must carry, in their canonical order.
REQUIRED_COLUMNS = (
    "order_id",
    "order_date",
    "customer_id",
    "product_id",
    "product_name",
    "category",
    "quantity",
    "unit_price",
    "country",
    "status",
)

# Optional columns that travel with each line but are never validated.
EXTRA_COLUMNS = ("sales_channel", "note")

ORDER_COLUMNS = REQUIRED_COLUMNS
CONTENT_COLUMNS = REQUIRED_COLUMNS + EXTRA_COLUMNS

# Default status sets: accepted statuses, and those that count as recognized revenue.
SUPPORTED_STATUSES = ("pending", "completed", "shipped", "cancelled")
REVENUE_STATUSES = ("completed", "shipped")
