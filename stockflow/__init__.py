"""Stock and sales data jobs on Spark: catalog and lot loading, the ordered stock fold for sales and orders, alerts, status, reports, retention and streaming."""
