SELECT fields.*, origin FROM merged_orders
