"""ETL jobs that load provider data through the Bronze, Silver and Gold layers."""
