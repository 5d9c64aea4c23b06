"""DataFrame-to-DataFrame operators: staging, id repair, tables, reports and models."""
