"""File I/O for input tables, warehouse tables, CSV staging and topics."""
