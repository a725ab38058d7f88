"""Writers: topics, keyed tables, warehouse tables and text archives."""
