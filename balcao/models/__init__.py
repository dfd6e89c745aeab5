"""Models trained on the silver tables. Unless stated otherwise, `sales` holds only valid sales."""
