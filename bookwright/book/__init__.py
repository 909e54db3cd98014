"""Level-2 order book row validation, SCD Type 2 history and derived analytics."""
