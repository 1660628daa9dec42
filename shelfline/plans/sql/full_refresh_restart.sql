WITH inventory AS $ledger_clean, sales_orders AS $loaded_orders
SELECT month, is_complete_month, synthetic_revenue, synthetic_orders, units_sold FROM $kpi_monthly
