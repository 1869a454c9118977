"""Jobs that update stored tables from incremental deliveries without a full reload.

Each job commits atomically, so a failure changes nothing, and is idempotent: replaying or rebatching deliveries
produces the same tables. A ledger for each silver table stores its full delivery history.
"""
