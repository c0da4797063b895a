"""Sales reports on invoices, products and customers."""
