SELECT COLUMNS(*)::VARCHAR FROM built_orders
