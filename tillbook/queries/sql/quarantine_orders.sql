SELECT * EXCLUDE (copy_number) FROM {tag_order_lines} WHERE reject_reason IS NOT NULL
