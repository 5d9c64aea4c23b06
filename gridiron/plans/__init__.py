"""Table storage, full builds and incremental refreshes."""
